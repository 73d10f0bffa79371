"""Tell a text's language by its nearest centroid, over TF-IDF vectors of character n-grams.

A language has several centroids, found by spherical k-means, so that its registers and genres need not share one mean.
A text takes the language of the centroid with the highest cosine, unless it lies further from it than nearly all of
that language's training texts lie from theirs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, size

from footfall.llm.batches import chunks, sum_over_batches, make_text_udf
from footfall.llm.columns import pack_columns, unpack_columns
from footfall.llm.fitting import compute_sampling_rate, uniform
from footfall.llm.sparse import VECTOR_SCHEMA, SparseRows, compute_idf
from footfall.llm.tokens import LETTER, MARK, CharacterBatch

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# A prime close to 2^32 divided by the golden ratio, the standard constant for 32-bit multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 12
# Bounds memory use: every task holds the model, and each centroid takes 256 KiB.
_MAX_CENTROIDS = 1024
_RESULT_SCHEMA = "struct<language: string, nearest_language: string, similarity: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    ``centroids`` has shape (n-gram buckets, centroids). ``languages`` and ``radii`` have one entry per centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def classify(self, texts: pa.Array) -> Iterator[tuple[str, str, float, bool]]:
        for terms, weights in _count_ngrams(texts).tf_idf(self.idf):
            if not len(terms) or not self.languages:
                yield UNDETERMINED, UNDETERMINED, 0.0, True
                continue
            similarities = weights @ self.centroids.take(terms, axis=0)
            nearest = similarities.argmax()
            language = self.languages[nearest]
            similarity = min(float(similarities[nearest]), 1.0)
            rejected = bool(1 - similarity > self.radii[nearest])
            yield UNDETERMINED if rejected else language, language, similarity, rejected


def fit_languages(
    documents: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    coverage: float = 0.99,
    min_radius: float = 0.5,
) -> LanguageModel:
    """Fit a language classifier on the rows with non-null ``text`` and ``lang``.

    Document frequencies are computed over all of those rows. Each language is clustered in a single task, on a
    hash-based sample of at most ``sample_per_language`` distinct texts. Its rejection radius is the ``coverage``
    quantile of their cosine distances, floored at ``min_radius`` because very small samples have near-zero distances.
    """
    labelled = documents.select("lang", "text").dropna()
    max_languages = _MAX_CENTROIDS // centroids_per_language
    text_counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("text", 0.02))
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values; a model holds at most {_MAX_CENTROIDS} centroids"
        )

    frequencies = sum_over_batches(
        labelled.select("text"), _count_document_frequencies, (_NUM_BUCKETS + 1,)
    )
    idf = compute_idf(frequencies[:-1], frequencies[-1]).astype(np.float32)

    def fit_centroids(group: pa.Table) -> pa.Table:
        vectors = SparseRows.from_arrow(
            group.sort_by("draw")["vector"][:sample_per_language].combine_chunks()
        )
        centroids, similarities = _spherical_kmeans(vectors, centroids_per_language)
        metadata = {
            "lang": group["lang"][0].as_py(),
            "radius": max(np.quantile(1 - similarities, coverage), min_radius),
        }
        return pa.Table.from_pylist(
            [{**metadata, "centroid": centroid.tobytes()} for centroid in centroids]
        )

    rates = [
        (language, compute_sampling_rate(sample_per_language, count))
        for language, count in text_counts
    ]
    rates = broadcast(
        documents.sparkSession.createDataFrame(rates, "lang string, rate double")
    )
    sampled = (
        labelled.withColumn("draw", uniform("text"))
        .join(rates, "lang")
        .filter("draw < rate")
    )
    sampled = sampled.dropDuplicates(["lang", "draw"])
    tf_idf_udf = make_text_udf(
        lambda texts: _count_ngrams(texts).tf_idf(idf), VECTOR_SCHEMA
    )
    vectorized = sampled.select(
        "lang", "draw", tf_idf_udf("text").alias("vector")
    ).filter(size("vector.terms") > 0)
    fitted = vectorized.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, radius double, centroid binary"
    )
    rows = sorted(fitted.collect())
    centroids = np.array(
        [np.frombuffer(row.centroid, np.float32) for row in rows]
    ).T.copy()
    return LanguageModel(
        idf,
        centroids,
        [row.lang for row in rows],
        np.array([row.radius for row in rows]),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Identify the language of each row from its full ``text``.

    Adds ``nearest_language``, its cosine ``similarity``, ``rejected`` (whether the distance exceeds the rejection
    radius) and ``language`` (the nearest language, or ``und`` if rejected).

    Both language columns are ``und``, with similarity 0, if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first. Rows are processed independently, so duplicates get identical
    results. Other columns pass through unless their names collide with an output column.
    """
    labelled = pack_columns(
        documents, outcome=make_text_udf(model.classify, _RESULT_SCHEMA)("text")
    )
    return unpack_columns(
        labelled,
        {
            name: col("outcome")[name]
            for name in labelled.schema["outcome"].dataType.names
        },
    )


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character 1- to 3-grams of each text's lowercased words (runs of letters padded with spaces)."""
    return SparseRows.counted_in_pieces(_count_subchunk_ngrams, texts)


def _count_subchunk_ngrams(texts: pa.Array) -> SparseRows:
    characters = CharacterBatch(texts)
    lengths = np.diff(characters.offsets)
    has_letter = np.repeat(characters.tally(LETTER) > characters.tally(MARK), lengths)
    in_word = np.concatenate(
        [
            [False],
            (characters.kinds & LETTER != 0) & has_letter,
            [False] * _MAX_NGRAM_LENGTH,
        ]
    )
    code_points = np.where(
        in_word, np.pad(characters.points, (1, _MAX_NGRAM_LENGTH)), np.uint32(ord(" "))
    )
    row_indices = np.repeat(np.arange(characters.count, dtype=np.uint32), lengths)

    char_count = len(row_indices)
    rows = []
    buckets = []
    hashes = np.zeros(char_count, np.uint32)
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes ^ hashes >> 15 ^ code_points[n - 1 :][:char_count]
        ) * _HASH_MULTIPLIER
        mask = (
            in_word[:char_count] | in_word[1:][:char_count]
            if n == 2
            else in_word[n // 2 :][:char_count]
        )
        rows.append(row_indices[mask])
        buckets.append(hashes[mask] >> 32 - _BUCKET_BITS)
    return SparseRows.counted(
        characters.count, np.concatenate(rows), np.concatenate(buckets), _NUM_BUCKETS
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield each chunk's document frequency per bucket, with its document count as the last element."""
    texts = batch["text"]
    for chunk in chunks(texts):
        counts = _count_ngrams(texts[chunk])
        yield np.append(np.bincount(counts.terms, minlength=_NUM_BUCKETS), counts.count)


def _spherical_kmeans(vectors: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` unit centroids and each vector's cosine similarity to its nearest centroid.

    Expects unit vectors in random order.
    """
    assignments = np.arange(vectors.count) % k
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = assignments[vectors.rows] * _NUM_BUCKETS + vectors.terms
        sums = np.bincount(flat_indices, vectors.weights, k * _NUM_BUCKETS).reshape(
            k, _NUM_BUCKETS
        )[np.unique(assignments)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        similarities = np.array([vectors.dot(centroid) for centroid in centroids])
        previous_assignments = assignments
        assignments = similarities.argmax(axis=0)
        if np.array_equal(previous_assignments, assignments):
            break
    return centroids, similarities.max(axis=0)
