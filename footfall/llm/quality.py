"""Score document quality with co-training (Blum and Mitchell, 1998), using a few labels and the unlabelled corpus.

Two naive Bayes classifiers are trained on separate feature views. The *content* view uses word, symbol and repeated
n-gram counts. The *metadata* view uses no vocabulary, only crawl metadata and page statistics: source, language, size,
layout, character composition and compressibility. After an initial fit on the labelled data, each view pseudo-labels
the unlabelled documents it is confident about to train the other view, and this repeats for a few rounds. Both views
are calibrated on held-out labels, as is the sum of their log-odds, which gives the final score.

Texts are read once. Each round is a single pass over the materialized features and shuffles only count tables.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, isnotnull, lit, xxhash64

from footfall.llm.batches import (
    as_bytes,
    iter_subchunks,
    sum_over_batches,
    make_text_udf,
)
from footfall.llm.fitting import Calibration, sample_labels, sigmoid, uniform
from footfall.llm.sparse import VECTOR_SCHEMA, SparseRows
from footfall.llm.tokens import (
    CAPITAL,
    DIGIT,
    LETTER,
    SYMBOL,
    CharacterBatch,
    mix_hash64,
    shingles,
)
from footfall.sources.scratch import materialize

_VIEWS = ("content", "metadata")
_NUM_BUCKETS = 1 << 13
_COUNTS_SHAPE = (len(_VIEWS), 2, _NUM_BUCKETS)
# The first content buckets are reserved for counts of word n-grams of these sizes that repeat within a text.
_REPEAT_NGRAM_SIZES = (2, 3, 5, 8)
_COUNTED_CHAR_CLASSES = (LETTER, CAPITAL, DIGIT, SYMBOL)
_SMOOTHING = 0.1
_MINIBATCH_ROWS = 1024


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. At most ``max_labelled`` labels are used, with a ``calibration_share`` fraction (capped at
    about ``max_calibration``) held out for calibration. Pseudo-labels need a probability of at least ``confidence``.
    """

    metadata_columns: Sequence[str] = ("source", "lang")
    exchanges: int = 3
    confidence: float = 0.95
    threshold: float = 0.5
    max_labelled: int = 100_000
    calibration_share: float = 0.3
    max_calibration: int = 4000


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability that quality is 1), per-view scores and ``keep`` for each row.

    ``labels`` has ``doc_id`` and ``quality``; null, conflicting and unmatched labels are ignored. Unless both classes
    are labelled, all rows get the smoothed positive rate, or get 0.5 and are kept. Null text is treated as empty,
    null metadata as its own category and a null id as unlabelled. Duplicate rows get identical scores. Other
    columns are ignored, and empty input gives an empty result.
    """
    features = materialize(_extract_features(documents, labels, config))
    calibration_table = materialize(
        features.filter("calibrating").dropDuplicates(["doc_id"])
    ).toArrow()
    calibration_labels = calibration_table["label"].to_numpy()
    calibration_vectors = [
        _normalize_counts(calibration_table[name].combine_chunks()) for name in _VIEWS
    ]

    views = None
    for iteration in range(config.exchanges + 1):
        train_df = features.filter("NOT calibrating").filter(
            lit(iteration > 0) | isnotnull("label")
        )
        counts = sum_over_batches(
            train_df,
            partial(_sum_features_by_class, views, config.confidence),
            _COUNTS_SHAPE,
        )
        views = [
            _View.fit(table, vectors, calibration_labels)
            for table, vectors in zip(counts, calibration_vectors)
        ]
    calibrator = Calibration.fit(
        sum(
            view.log_odds(vectors) for view, vectors in zip(views, calibration_vectors)
        ),
        calibration_labels,
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for minibatch in (
            minibatch for batch in batches for minibatch in _iter_minibatches(batch)
        ):
            log_odds = {
                name: view.log_odds(_normalize_counts(minibatch[name]))
                for name, view in zip(_VIEWS, views)
            }
            view_scores = {
                f"{name}_score": sigmoid(logits) for name, logits in log_odds.items()
            }
            score = calibrator.probability(sum(log_odds.values()))
            yield pa.record_batch(
                {"doc_id": minibatch["doc_id"], "score": score, **view_scores}
            )

    id_type = features.schema["doc_id"].dataType.simpleString()
    scored = features.mapInArrow(
        score_batches,
        f"doc_id {id_type}, score double, content_score double, metadata_score double",
    )
    return scored.withColumn("keep", col("score") >= config.threshold)


class _View(NamedTuple):
    """A calibrated multinomial naive Bayes classifier."""

    log_ratios: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        counts: np.ndarray,
        calibration_vectors: SparseRows,
        calibration_labels: np.ndarray,
    ) -> "_View":
        """Fit on ``counts`` (one row per class), smoothing towards the pooled counts so a rare class is not favoured."""
        totals = counts.sum(axis=1, keepdims=True)
        log_ratios = np.zeros(_NUM_BUCKETS)
        if totals.all():
            likelihoods = (
                counts / totals + _SMOOTHING * (counts.sum(axis=0) + 1) / totals.sum()
            )
            log_ratios = np.log(likelihoods[1] / likelihoods[0])
        return cls(
            log_ratios,
            Calibration.fit(calibration_vectors.dot(log_ratios), calibration_labels),
        )

    def log_odds(self, vectors: SparseRows) -> np.ndarray:
        return self.calibration.log_odds(vectors.dot(self.log_ratios))


def _sum_features_by_class(
    views: list[_View] | None, confidence: float, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield feature sums by view and class, using the true label if present, else the other view's pseudo-label."""
    for minibatch in _iter_minibatches(batch):
        vectors = [_normalize_counts(minibatch[name]) for name in _VIEWS]
        labels = [minibatch["label"].fill_null(-1).to_numpy()] * len(_VIEWS)
        if views:
            probabilities = [
                sigmoid(view.log_odds(matrix)) for view, matrix in zip(views, vectors)
            ]
            pseudo_labels = [
                np.select([p >= confidence, p <= 1 - confidence], [1, 0], -1)
                for p in probabilities
            ]
            labels = [
                np.where(label >= 0, label, pseudo)
                for label, pseudo in zip(labels, reversed(pseudo_labels))
            ]
        sums = [
            np.bincount(
                (label[matrix.rows] + 1) * _NUM_BUCKETS + matrix.terms,
                matrix.weights,
                3 * _NUM_BUCKETS,
            )[_NUM_BUCKETS:]
            for label, matrix in zip(labels, vectors)
        ]
        yield np.reshape(sums, _COUNTS_SHAPE)


def _iter_minibatches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _MINIBATCH_ROWS)
        for start in range(0, len(batch), _MINIBATCH_ROWS)
    )


def _normalize_counts(count_vectors: pa.StructArray) -> SparseRows:
    """L2-normalize the square roots of the counts so that long texts do not outweigh short ones."""
    counts = SparseRows.from_arrow(count_vectors)
    return counts.unit(np.sqrt(counts.weights))


def _extract_features(
    documents: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    """Return each row's feature counts for both views, its nullable ``label`` and a ``calibrating`` holdout flag."""
    sampled_labels = materialize(sample_labels(labels, "quality", config.max_labelled))
    calibration_fraction = min(
        config.calibration_share,
        config.max_calibration / max(sampled_labels.count(), 1),
    )
    metadata_hashes = array(
        *[xxhash64(lit(name), name) for name in config.metadata_columns]
    ).cast("array<long>")
    views = make_text_udf(
        _count_view_features,
        f"struct<content: {VECTOR_SCHEMA}, metadata: {VECTOR_SCHEMA}>",
    )("text", metadata_hashes)
    features = documents.select("doc_id", views.alias("views")).join(
        broadcast(sampled_labels), "doc_id", "left"
    )
    is_calibration = isnotnull("label") & (
        uniform("doc_id", lit("calibration")) < calibration_fraction
    )
    return features.select(
        "doc_id", "views.*", "label", is_calibration.alias("calibrating")
    )


def _count_view_features(texts: pa.Array, recorded: pa.ListArray) -> Iterator[tuple]:
    (word_rows, word_hashes), (symbol_rows, symbol_hashes), char_counts = _tokenize(
        texts
    )
    tokens = (
        np.concatenate([word_hashes, symbol_hashes])
        % (_NUM_BUCKETS - len(_REPEAT_NGRAM_SIZES))
    ).astype(np.uint16)
    rows = [word_rows.astype(np.uint16), symbol_rows.astype(np.uint16)]
    buckets = [tokens + len(_REPEAT_NGRAM_SIZES)]
    for bucket, ngram_size in enumerate(_REPEAT_NGRAM_SIZES):
        rows.append(
            _find_duplicate_hash_rows(*shingles(word_rows, word_hashes, ngram_size))
        )
        buckets.append(np.full(len(rows[-1]), bucket, np.uint16))
    content = SparseRows.counted(
        len(texts), np.concatenate(rows), np.concatenate(buckets), _NUM_BUCKETS
    )

    metrics = _compute_page_metrics(
        texts, char_counts, np.bincount(word_rows, minlength=len(texts))
    )
    bin_hashes = mix_hash64(
        np.floor(metrics).astype(np.uint64) << 8
        | np.arange(metrics.shape[1], dtype=np.uint64)
    )
    feature_hashes = np.hstack(
        [
            bin_hashes,
            recorded.flatten().to_numpy().view(np.uint64).reshape(len(texts), -1),
        ]
    )
    feature_rows = np.repeat(np.arange(len(texts)), feature_hashes.shape[1])
    return zip(
        content,
        SparseRows.counted(
            len(texts),
            feature_rows,
            feature_hashes.ravel() % _NUM_BUCKETS,
            _NUM_BUCKETS,
        ),
    )


def _tokenize(texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Return row indices and hashes for words and for symbols, plus each text's length and character class counts."""
    words = []
    symbols = []
    char_counts = np.zeros((len(texts), 1 + len(_COUNTED_CHAR_CLASSES)), np.int64)
    for row_indices, subchunk in iter_subchunks(texts):
        characters = CharacterBatch(subchunk)
        for tokens, spans in (words, characters.words()), (
            symbols,
            characters.runs(SYMBOL),
        ):
            tokens.append(
                (row_indices[spans.texts], characters.hashes(spans.starts, spans.ends))
            )
        counts = np.diff(characters.offsets), *map(
            characters.tally, _COUNTED_CHAR_CLASSES
        )
        np.add.at(char_counts, row_indices, np.column_stack(counts))
    return (
        list(map(np.concatenate, zip(*words))),
        list(map(np.concatenate, zip(*symbols))),
        char_counts,
    )


def _find_duplicate_hash_rows(
    row_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the row index of each repeat of a hash within its row. A chunk's row indices fit in 16 bits."""
    keys = np.sort(row_indices.astype(np.uint64) << 48 | hashes >> 16)
    return (keys[1:][keys[1:] == keys[:-1]] >> 48).astype(np.uint16)


def _compute_page_metrics(
    texts: pa.Array, char_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return one row of metrics per text, each scaled so that flooring it gives meaningful bins."""
    encoded = as_bytes(texts)
    lines_per_text = [text.split(b"\n") for text in encoded]
    line_counts = np.array([len(lines) for lines in lines_per_text])
    lengths, letter_counts, *other_class_counts = char_counts.T
    return np.column_stack(
        [
            2 * np.log2(lengths),
            2 * np.log2(word_counts + 1),
            2 * np.log2(line_counts),
            2 * np.log2(word_counts / line_counts + 1),
            2 * letter_counts / (word_counts + 1),
            8 * np.array([len(set(lines)) for lines in lines_per_text]) / line_counts,
            12
            * np.array(
                [len(pa.compress(text, "snappy")) / (len(text) + 8) for text in encoded]
            ),
            *[10 * np.sqrt(counts / lengths) for counts in other_class_counts],
        ]
    )
