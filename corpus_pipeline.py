"""Build a training mix from raw documents using five ``footfall.llm`` stages.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All but the last preserve the
input columns. See each underlying operator for how it handles nulls, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from footfall.llm.columns import pack_columns, unpack_columns, word_count
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.line_dedup import remove_repeated_lines
from footfall.llm.mixing import assign_cyclic_weights, mix_sources
from footfall.llm.queries import TOXICITY_THRESHOLD, read_table, toxicity_model
from footfall.llm.simhash import drop_near_duplicates
from footfall.llm.toxicity import drop_toxic
from footfall.session import build_session
from footfall.sources.scratch import create_scratch_folder, scratch_scope


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic based on their nearest labelled neighbours in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line spans and recompute ``n_chars`` for modified documents.

    Documents left without any words are dropped. Documents that were already null or blank are kept unchanged.
    """
    packed_df = pack_columns(docs, doc_id=col("doc_id"), text=col("text"))
    is_unchanged = col("removed_lines") == 0
    deduplicated_df = remove_repeated_lines(packed_df).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unpack_columns(deduplicated_df, {"text": col("text"), "n_chars": n_chars})


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster (three-word shingles, Hamming distance of at most two)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same word count with cyclic source weights 1, 2, 3 and up to three copies, indexed by ``copy``."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs),
        word_count("text"),
        share=1.0,
        max_repeats=3.0,
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("source_mixing", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``.

    Each stage's output is written to scratch space as Parquet and deleted once the next stage has consumed it.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(str(folder / name))
        if previous_folder:
            previous_folder.remove_own()
        docs = spark.read.parquet(str(folder / name))
        previous_folder = folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
