"""Queries that run each operator over a full table with production settings and return a compact report.

The data directory has ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each stored as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    floor,
    format_string,
    isnotnull,
    length,
    lower,
    lpad,
    raise_error,
    sha2,
    size,
    transform,
    when,
)

from footfall.llm.columns import assign_fold, word_count
from footfall.llm.decontamination import find_contamination
from footfall.llm.html_extraction import extract_main_text
from footfall.llm.language import fit_languages, identify_languages
from footfall.llm.line_dedup import remove_repeated_lines
from footfall.llm.mixing import assign_cyclic_weights, plan_mix
from footfall.llm.quality import score_quality
from footfall.llm.secret_scan import BASE_RULES, scan_for_secrets
from footfall.llm.simhash import find_near_duplicate_groups
from footfall.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from footfall.llm.vector_search import is_finite, top_k_inner_products
from footfall.sources.scratch import materialize, create_scratch_folder

TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen three-line passages, and the removed line spans."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A fifth of the labels are ``held_out`` for evaluation."""
    held_out = _in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "keep",
        "content_score",
        "metadata_score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group, linked by a Hamming distance of at most 2."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product neighbours of every fiftieth embedding, quantizing components to 1/256."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 256
        overflow_error = raise_error(
            format_string("a component of vector %s does not fit a long", "vec_id")
        )
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(overflow_error)

    embeddings = read_table(spark, data_dir, "embeddings")
    is_valid = isnotnull("vec_id") & is_finite("embedding")
    vectors = embeddings.select(
        "vec_id", when(is_valid, transform("embedding", quantize)).alias("vector")
    )
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-similarity predictions. A fifth are ``held_out`` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    predictions = identify_languages(
        documents.select("doc_id", "text"), fit_languages(documents.filter(~held_out))
    )
    prediction_columns = [
        col("nearest_language").alias("lang_pred"),
        col("similarity").alias("score"),
    ]
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *prediction_columns, "rejected"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rules' findings.

    If ``ledger_dir`` holds the ledger of an earlier run, only new texts are scanned.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger_dir = ledger_dir or str(create_scratch_folder(spark) / "ledger")
    scanned = scan_for_secrets(read_table(spark, data_dir, "documents"), ledger_dir)
    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out a third."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(3, 1))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples supporting it. A third are ``held_out``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, toxicity_model(spark, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(3, 1).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_plan = plan_mix(sizes, assign_cyclic_weights(sizes), col("size"))
    sampled_words = col("size") * col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _in_fold(num_folds: int, fold_index: int) -> Column:
    return assign_fold(num_folds).eqNullSafe(fold_index)
