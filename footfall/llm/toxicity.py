"""Score toxicity with k-nearest neighbours (kNN) on TF-IDF cosine similarity, returning the neighbours as evidence.

Terms are words and word prefixes, so inflections and compounds of a slur map to the same term. Abuse is usually a few
words in a text on any topic, so cosine similarity over all terms would match on topic rather than toxicity. The
vocabulary is therefore limited to terms that are much more frequent in toxic examples, each weighted by the confidence
of that association. All words without a high-confidence term count towards a single background term.

Each text is matched by exact search against a block-max inverted index of the examples. Its neighbours' labels are
combined in a distance-weighted vote, which is calibrated on the examples' leave-one-out votes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    least,
    lit,
    log,
    sha2,
    try_divide,
    when,
)

from footfall.llm.batches import chunks, iter_subchunks, sum_over_batches, make_text_udf
from footfall.llm.block_max import BlockMaxIndex
from footfall.llm.columns import pack_columns, unpack_columns
from footfall.llm.fitting import Calibration, sample_labels
from footfall.llm.sparse import VECTOR_SCHEMA, SparseRows, compute_idf
from footfall.llm.tokens import CharacterBatch, HashSet
from footfall.sources.scratch import materialize

_STEM_LENGTHS = (4, 5, 6, 7)
# A term's weight is its confidence raised to this power, so that the many spurious associations contribute little.
_UNCERTAINTY_EXPONENT = 3
# Keeps the weight of a neighbour at distance 0 finite.
_MIN_DISTANCE = 0.1
# Weight of the base rate in every vote. Neighbour weights range from about 1 to 100.
_PRIOR_WEIGHT = 1.0
_RESULT_SCHEMA = "struct<score: double, evidence: array<struct<example_id: long, label: int, cosine: double>>>"


class Vocabulary:
    """Selected terms by descending association, with low-confidence terms last, followed by the background term."""

    def __init__(self, hashes: np.ndarray, num_low_confidence: int = 0):
        self._first_doubtful = len(hashes) - num_low_confidence
        self._numbers = np.argsort(hashes)
        self._terms = HashSet(hashes[self._numbers])
        self.width = len(hashes) + 1

    def counts(self, texts: pa.Array) -> SparseRows:
        """Count each word under its most predictive term. Low-confidence matches also count as the background term."""
        return SparseRows.counted_in_pieces(self._piece_counts, texts)

    def _piece_counts(self, texts: pa.Array) -> SparseRows:
        rows, word_indices, hashes = _terms(texts)
        matched_indices, positions = self._terms.find(hashes)
        terms = np.full(len(rows), self.width - 1)
        np.minimum.at(terms, word_indices[matched_indices], self._numbers[positions])
        background_rows = rows[
            (terms >= self._first_doubtful) & (terms < self.width - 1)
        ]
        rows = np.append(rows, background_rows)
        terms = np.append(terms, np.full(len(background_rows), self.width - 1))
        return SparseRows.counted(len(texts), rows, terms, self.width)

    def document_frequencies(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the document frequencies for each chunk, with the document count appended as the last element."""
        texts = batch["text"]
        for rows in chunks(texts):
            counts = self.counts(texts[rows])
            yield np.append(
                np.bincount(counts.terms, minlength=self.width), counts.count
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN toxicity classifier. Examples with identical vectors share one ``index`` row. For each row, ``tallies``
    holds the clean and toxic example counts, and ``witnesses`` holds the id and label of a representative example with
    the majority label. Each term's ``idf`` is scaled by its confidence weight."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    tallies: np.ndarray
    witnesses: list[tuple[int, int]]
    neighbours: int
    base_rate: float
    calibration: Calibration = Calibration(0.0, 0.0)

    def assess(self, texts: pa.Array) -> Iterator[tuple[float, list]]:
        """Yield the toxicity score and evidence for each text."""
        cache = {}
        for terms, weights in self.vocabulary.counts(texts).tf_idf(self.idf):
            cache_key = terms.tobytes(), weights.tobytes()
            if cache_key not in cache:
                rows, cosines = self.index.nearest(terms, weights, self.neighbours)
                evidence = [
                    (*self.witnesses[row], min(cosine, 1.0))
                    for row, cosine in zip(rows, cosines.tolist())
                ]
                cache[cache_key] = (
                    self.calibration.probability(
                        self._vote(self.tallies[rows], cosines)
                    ),
                    evidence,
                )
            yield cache[cache_key]

    def vote_of_others(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        held_out_row: int,
        held_out_label: int,
    ) -> float:
        """Return the leave-one-out vote for a training example."""
        rows, cosines = self.index.nearest(terms, weights, self.neighbours + 1)
        label_counts = self.tallies[rows]
        label_counts[rows == held_out_row, held_out_label] -= 1
        return self._vote(label_counts, cosines)

    def _vote(self, label_counts: np.ndarray, cosines: np.ndarray) -> float:
        """Return the weighted fraction of toxic neighbours. Identical examples share the remaining top-k slots."""
        group_sizes = label_counts.sum(axis=1)
        neighbour_counts = np.clip(
            self.neighbours - (np.cumsum(group_sizes) - group_sizes), 0, group_sizes
        )
        weights = neighbour_counts / (1 - cosines + _MIN_DISTANCE) ** 2
        toxic_weight = weights @ (label_counts[:, 1] / np.maximum(group_sizes, 1))
        return (toxic_weight + _PRIOR_WEIGHT * self.base_rate) / (
            weights.sum() + _PRIOR_WEIGHT
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 7,
    max_examples: int = 50_000,
    min_association: float = 15.0,
    min_odds_ratio: float = 4.0,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_examples`` documents that ``labels`` marks as ``toxic`` 0 or 1.

    The vocabulary contains all terms with a toxicity odds ratio of at least ``min_odds_ratio``, with no minimum
    frequency. A term gets full weight once its G statistic against the label reaches ``min_association`` (15 is
    p = 0.0001) and is down-weighted below that. Texts are deduplicated for both statistics; otherwise every word of a
    repeated text would appear predictive. Document frequencies are computed over all ``documents``. Null, conflicting
    and unmatched labels are ignored, as are null texts. If an id has several texts, the first in sort order is used.
    """
    sample = sample_labels(labels, "toxic", max_examples)
    labelled = (
        documents.select(col("doc_id").cast("long"), "text")
        .dropna()
        .join(sample, "doc_id")
    )
    examples = materialize(
        labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )
    hashes, term_weights = _select_toxic_terms(
        _deduplicate_examples(examples), min_association, min_odds_ratio
    )
    vocabulary = Vocabulary(hashes, np.count_nonzero(term_weights < 1))
    frequencies = sum_over_batches(
        documents.select("text"),
        vocabulary.document_frequencies,
        (vocabulary.width + 1,),
    )
    idf = compute_idf(frequencies[:-1], frequencies[-1]) * np.append(term_weights, 1.0)

    tf_idf_udf = make_text_udf(
        lambda texts: vocabulary.counts(texts).tf_idf(idf), VECTOR_SCHEMA
    )
    entries = materialize(
        _build_index_entries(
            examples.select("doc_id", "label", tf_idf_udf("text").alias("vector"))
        )
    )
    table = entries.toArrow().sort_by(
        [(name, "ascending") for name in ("leading_term", "leading_weight", "witness")]
    )
    label_counts = np.column_stack(
        [table["clean"].to_numpy(), table["toxic"].to_numpy()]
    )
    index = BlockMaxIndex(
        SparseRows.from_arrow(table["vector"].combine_chunks()), vocabulary.width
    )
    representatives = list(
        zip(table["witness"].to_pylist(), table["label"].to_pylist())
    )
    base_rate = (label_counts[:, 1].sum() + 1) / (label_counts.sum() + 2)
    model = ToxicityModel(
        vocabulary, idf, index, label_counts, representatives, neighbours, base_rate
    )
    return replace(model, calibration=_fit_calibration(model, entries))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``evidence``, its nearest examples.

    Null texts and texts without words have no neighbours and get the calibrated base rate. A model that lacks examples
    of either label gives every text its smoothed base rate, which is 0.5 if there are no examples. Distance ties are
    broken deterministically, and duplicate rows get identical results. Other columns pass through unless their names
    collide with an output column.
    """
    scored = pack_columns(documents, outcome=_predict_toxicity(model))
    return unpack_columns(
        scored, {name: col("outcome")[name] for name in ("score", "evidence")}
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    return documents.filter(_predict_toxicity(model)["score"] < threshold)


def _predict_toxicity(model: ToxicityModel) -> Column:
    return make_text_udf(model.assess, _RESULT_SCHEMA)("text")


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index, each term's source word index, and each term's hash."""
    characters = CharacterBatch(texts)
    text_indices, starts, ends = characters.words()
    word_indices = [np.arange(len(starts))]
    hashes = [characters.hashes(starts, ends)]
    for stem_length in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(ends - starts > stem_length))
        hashes.append(
            characters.hashes(
                starts[word_indices[-1]], starts[word_indices[-1]] + stem_length
            )
        )
    return text_indices, np.concatenate(word_indices), np.concatenate(hashes)


def _iter_term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every term, one subchunk at a time."""
    for source_indices, subchunk in iter_subchunks(texts):
        text_indices, word_indices, hashes = _terms(subchunk)
        yield source_indices[text_indices[word_indices]].astype(np.int32), hashes


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per text, labelled toxic if most of its duplicates are. Shuffles digests instead of texts."""
    majority_label = (avg("label") > 0.5).cast("int").alias("label")
    representatives = examples.groupBy(sha2("text", 256)).agg(
        F.min("doc_id").alias("doc_id"), majority_label
    )
    return examples.drop("label").join(
        broadcast(materialize(representatives.select("doc_id", "label"))), "doc_id"
    )


def _select_toxic_terms(
    examples: DataFrame, min_association: float, min_odds_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and weights (at most 1) of terms whose presence or repetition is associated with toxicity."""
    batch_counts = examples.mapInArrow(
        _count_term_occurrences, "term long, times byte, texts long, toxic long"
    )
    term_counts = batch_counts.groupBy("term", "times").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    total, total_toxic = examples.agg(F.count("*"), count_if(col("label") == 1)).first()

    def log_likelihood(toxic_count: Column, text_count: Column) -> Column:
        counts = toxic_count, text_count - toxic_count
        return sum(
            coalesce(count * log(try_divide(count, text_count)), lit(0.0))
            for count in counts
        )

    toxic, texts = col("toxic"), col("texts")
    alt_ll = log_likelihood(toxic, texts) + log_likelihood(
        total_toxic - toxic, total - texts
    )
    null_ll = log_likelihood(lit(total_toxic), lit(total))
    clean = texts - toxic
    odds_ratio = (
        (toxic + 0.5)
        / (clean + 0.5)
        * (total - total_toxic - clean + 0.5)
        / (total_toxic - toxic + 0.5)
    )
    scored = term_counts.filter(odds_ratio >= min_odds_ratio).select(
        "term", (2 * (alt_ll - null_ll)).alias("association")
    )
    # No term is significant in a very small sample, so cap the threshold at half a perfect predictor's G statistic.
    confidence = least(
        try_divide("best", least(lit(min_association), -null_ll)), lit(1.0)
    )
    selected = (
        scored.filter("association > 0")
        .groupBy("term")
        .agg(F.max("association").alias("best"))
    )
    table = (
        selected.withColumn("sureness", confidence)
        .toArrow()
        .sort_by([("best", "descending"), ("term", "ascending")])
    )
    return (
        table["term"].to_numpy().view(np.uint64),
        table["sureness"].to_numpy() ** _UNCERTAINTY_EXPONENT,
    )


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count, per batch, the ``texts`` containing each term at least 1 or 2 ``times`` and how many are ``toxic``."""
    for batch in filter(len, batches):
        occurrences = []
        for rows in chunks(batch["text"]):
            text_indices, hashes = map(
                np.concatenate, zip(*_iter_term_hashes(batch["text"][rows]))
            )
            unique_hashes, term_ids = np.unique(hashes, return_inverse=True)
            counts = SparseRows.counted(
                rows.stop - rows.start, text_indices, term_ids, len(unique_hashes)
            )
            terms = unique_hashes[counts.terms].view(np.int64)
            labels = batch["label"][rows].take(counts.rows)
            for min_count in (1, 2):
                columns = {
                    "term": terms,
                    "times": np.full(len(terms), min_count, np.int8),
                    "label": labels.cast(pa.int8()),
                }
                occurrences.append(
                    pa.record_batch(columns).filter(counts.weights >= min_count)
                )
        grouped = pa.Table.from_batches(occurrences).group_by(
            ["term", "times"], use_threads=False
        )
        aggregated = grouped.aggregate([("label", "count"), ("label", "sum")])
        yield from aggregated.rename_columns(
            {"label_count": "texts", "label_sum": "toxic"}
        ).to_batches()


def _build_index_entries(examples: DataFrame) -> DataFrame:
    """Return one row per distinct ``vector``. Sorting by leading term and weight clusters similar vectors."""
    is_toxic = col("label") == 1
    aggregated = examples.groupBy("vector").agg(
        count_if(~is_toxic).alias("clean"),
        count_if(is_toxic).alias("toxic"),
        array(
            F.min(when(~is_toxic, col("doc_id"))), F.min(when(is_toxic, col("doc_id")))
        ).alias("first_ids"),
    )
    majority_label = (col("toxic") > col("clean")).cast("int")
    top_term = array_max(arrays_zip("vector.weights", "vector.terms"))
    sort_keys = top_term["terms"].alias("leading_term"), top_term["weights"].alias(
        "leading_weight"
    )
    representative_id = col("first_ids")[majority_label].alias("witness")
    return aggregated.select(
        "vector",
        "clean",
        "toxic",
        majority_label.alias("label"),
        representative_id,
        *sort_keys,
    )


def _fit_calibration(model: ToxicityModel, entries: DataFrame) -> Calibration:
    """Fit the calibration on the leave-one-out votes of all examples."""

    def compute_leave_one_out_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_by_example_id = {
            example_id: row for row, (example_id, _) in enumerate(model.witnesses)
        }
        for batch in filter(len, batches):
            rows = [
                row_by_example_id[example_id]
                for example_id in batch["witness"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "vote": model.vote_of_others(*vector, row, label),
                        "label": label,
                        "examples": int(example_count),
                    }
                    for row, vector in zip(rows, SparseRows.from_arrow(batch["vector"]))
                    for label, example_count in enumerate(model.tallies[row])
                    if example_count
                ]
            )

    # Entries are small but each needs a kNN search, so size-based partitioning would create too few tasks.
    repartitioned = entries.repartition(
        entries.sparkSession.sparkContext.defaultParallelism, "witness"
    )
    votes = (
        repartitioned.mapInArrow(
            compute_leave_one_out_votes, "vote double, label long, examples long"
        )
        .toArrow()
        .sort_by("vote")
    )
    example_votes = votes.take(
        np.repeat(np.arange(len(votes)), votes["examples"].to_numpy())
    )
    return Calibration.fit(
        example_votes["vote"].to_numpy(), example_votes["label"].to_numpy()
    )
