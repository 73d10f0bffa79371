"""Detect benchmark contamination with size-partitioned MinHash containment search (based on Zhu et al., 2016).

A 40-word item fully contained in a 4,000-word document has a Jaccard similarity of only 0.01 with it, so no single
signature length suits all sizes. Items and documents are therefore partitioned by shingle count, in powers of two,
and the signature length for each pair of partitions is derived from their bounds and the containment threshold.

Signatures use one-permutation MinHash: the leading bits of a shingle hash select a bin, and each bin keeps its minimum.
An item that shares a minimum with a document is a candidate, and is then verified against all of its shingles.

Both sides are shingled on executors and matched with salted joins on the hashes, so the corpus is scanned once
regardless of benchmark size. A Bloom filter of the benchmark shingles removes most non-matching shingles before those
joins, with no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    size,
)

from footfall.llm.batches import make_text_udf
from footfall.llm.columns import document_key, pack_columns, unpack_columns
from footfall.llm.skew import apply_join_hint, find_skewed_keys, with_salt
from footfall.llm.tokens import hashed_words, shingles
from footfall.sources.scratch import materialize

_ITEM_SCHEMA = (
    "struct<width: int, size_class: int, shingles: array<long>, gaps: array<long>>"
)
_SIGNATURES_SCHEMA = (
    "array<struct<size_class: int, bin_bits: int, minima: array<long>>>"
)
_PREFILTER_SCHEMA = f"struct<shingles: array<long>, signatures: {_SIGNATURES_SCHEMA}>"
# The six hash bits at each offset select a bit within a 64-bit Bloom filter word; the higher bits select the word.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class ContainmentSearchConfig:
    """Search settings. A document is contaminated if it contains at least ``threshold`` of an item's distinct shingles.

    ``miss_rate`` bounds the false negative rate for a pair at the threshold, given worst-case sizes within its two
    partitions. ``block_bytes`` caps each task's Bloom filter; a smaller one shuffles more data but loses no matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_bytes: int = 32 << 20

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "a shingle needs a word, and threshold and miss_rate must lie between 0 and 1"
            )

    def bins_per_shingle(self, min_item_shingles: int) -> float:
        """Return the number of bins per shingle needed for a matching document and item to become a candidate pair.

        A pair is missed if every shared shingle collides with a smaller hash in its bin. With ``load`` shingles per
        bin, the probability of such a collision is at most ``load / (load + 2)`` per shingle.
        """
        collision_prob = self.miss_rate ** (
            1 / math.ceil(self.threshold * min_item_shingles)
        )
        return (1 - collision_prob) / (2 * collision_prob)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Return one row per document-item match, with ``doc_id``, ``item_id``, both shingle counts and ``containment``.

    Text is tokenised into lowercase alphanumeric words, so punctuation and formatting do not affect matching. An item
    shorter than a shingle is matched as a single phrase. Null texts and texts without words never match, and the result
    is empty if either input is. Null IDs are preserved, duplicate items count once, duplicate documents are reported
    once per row, and other columns are ignored.
    """
    matches_df = _find_matches(
        documents, col("doc_id"), benchmark, search
    ).withColumnRenamed("key", "doc_id")
    return matches_df.select(
        "doc_id", "item_id", "shared_shingles", "item_shingles", "containment"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Drop the rows matched by ``find_contamination``, preserving all columns. Scans ``documents`` twice."""
    matched_keys_df = materialize(
        _find_matches(documents, document_key(), benchmark, search)
        .select("key")
        .distinct()
    )
    packed_df = pack_columns(documents, key=document_key())
    return unpack_columns(
        packed_df.join(
            apply_join_hint(matched_keys_df, matched_keys_df.count()),
            "key",
            "left_anti",
        ),
        {},
    )


class _SizePartition(NamedTuple):
    """Partition of items whose count of ``width``-word shingles is in ``[2 ** (size_class - 1), 2 ** size_class)``."""

    width: int
    size_class: int
    fewest_shingles: int

    def bin_bits(
        self, document_shingle_count: int, search: ContainmentSearchConfig
    ) -> int:
        """Return the number of leading hash bits that select a bin, given the document's size partition."""
        upper_size = 1 << self.size_class
        max_union_size = (1 << document_shingle_count.bit_length()) + upper_size
        return min(
            max(
                math.ceil(
                    math.log2(max_union_size * search.bins_per_shingle(upper_size // 2))
                ),
                1,
            ),
            64,
        )


class _ShingleBloomFilter:
    """Bloom filter of the benchmark shingles. Built on executors; only the size-capped bit array is collected."""

    def __init__(self, items_df: DataFrame, max_bytes: int):
        target_words = min(
            4 * (items_df.agg(F.sum("item_shingles")).first()[0] or 0), max_bytes // 8
        )
        self._words = np.zeros(1 << max(target_words, 1).bit_length() - 1, np.uint64)
        word_index = shiftrightunsigned("shingle", _WORD_SHIFT).bitwiseAND(
            len(self._words) - 1
        )
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
        )
        shingles_df = items_df.select(explode("shingles").alias("shingle"))
        table = (
            shingles_df.groupBy(word_index.alias("word"))
            .agg(bit_or(bitmask).alias("bits"))
            .toArrow()
        )
        self._words[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that might be in the benchmark."""
        words = self._words.take(
            (hashes >> _WORD_SHIFT & len(self._words) - 1).view(np.int64)
        )
        hit_indices = np.flatnonzero(words)
        for shift in _BIT_SHIFTS:
            hit_indices = hit_indices[
                (words[hit_indices] >> (hashes[hit_indices] >> shift & 63) & 1) == 1
            ]
        return hit_indices


def _find_matches(
    documents: DataFrame,
    key: Column,
    benchmark: DataFrame,
    search: ContainmentSearchConfig,
) -> DataFrame:
    """Match each document row, identified by ``key``, to the items it contains, including their shingle counts."""
    items_df = _prepare_benchmark_items(benchmark, search)
    partitions = [
        _SizePartition(*row)
        for row in items_df.groupBy("width", "size_class")
        .min("item_shingles")
        .collect()
    ]
    prefilter_udf = make_text_udf(
        partial(
            _prefilter_texts,
            search,
            partitions,
            _ShingleBloomFilter(items_df, search.block_bytes),
        ),
        _PREFILTER_SCHEMA,
    )
    prefiltered_df = documents.select(
        key.alias("key"), prefilter_udf("text").alias("found")
    ).filter(isnotnull("found"))
    candidates_df = materialize(
        prefiltered_df.select(
            monotonically_increasing_id().alias("suspect"), "key", "found.*"
        )
    )

    shingle = explode("shingles").alias("shingle")
    pairs_df = _salted_merge_join(
        _find_candidate_pairs(candidates_df, items_df), items_df, ["item"], "suspect"
    )
    item_shingles_df = pairs_df.select(
        "suspect", "item", "item_id", "item_shingles", shingle
    )
    shared_df = item_shingles_df.join(
        candidates_df.select("suspect", "key", shingle).hint("merge"),
        ["suspect", "shingle"],
    )
    containment_df = shared_df.groupBy(
        "suspect", "key", "item", "item_id", "item_shingles"
    ).agg(
        count("*").cast("int").alias("shared_shingles"),
        (count("*") / col("item_shingles")).alias("containment"),
    )
    return containment_df.filter(col("containment") >= search.threshold)


def _prepare_benchmark_items(
    benchmark: DataFrame, search: ContainmentSearchConfig
) -> DataFrame:
    """Deduplicate the items, drop those without words, and add a surrogate key ``item``, size partition and shingles.

    Each hash is stored with its XOR delta (``gaps``), so one table provides item signatures of every length.
    """

    def shingle_items(texts: pa.Array) -> Iterator[tuple]:
        for words in _group_hashes_by_text(*hashed_words(texts), len(texts)):
            width = min(search.shingle_words, len(words))
            hashes = (
                _deduplicate_hashes(shingles(np.zeros(len(words)), words, width)[1])
                if width
                else words
            )
            yield width, len(hashes).bit_length(), hashes.view(np.int64), _xor_deltas(
                hashes
            ).view(np.int64)

    items_df = benchmark.select(col("item_id").cast("long"), "text").distinct()
    items_df = items_df.select(
        "item_id", make_text_udf(shingle_items, _ITEM_SCHEMA)("text").alias("found")
    ).filter("found.width > 0")
    keyed_df = items_df.select(
        monotonically_increasing_id().alias("item"), "item_id", "found.*"
    )
    return materialize(keyed_df.withColumn("item_shingles", size("shingles")))


def _prefilter_texts(
    search: ContainmentSearchConfig,
    partitions: list[_SizePartition],
    known: _ShingleBloomFilter,
    texts: pa.Array,
) -> list[tuple | None]:
    """Return each text's shingles that pass the Bloom filter, and the subset in its signature for each item partition.

    The result for a text is null if too few shingles pass for it to contain any item.
    """
    results = [([], []) for _ in range(len(texts))]
    words = hashed_words(texts)
    for width in {partition.width for partition in partitions}:
        row_indices, hashes = shingles(*words, width)
        hashes_by_text = _group_hashes_by_text(row_indices, hashes, len(texts))
        same_width_partitions = [
            partition for partition in partitions if partition.width == width
        ]
        min_shingles = min(
            partition.fewest_shingles for partition in same_width_partitions
        )
        for row in np.flatnonzero(
            np.bincount(row_indices[known.passing(hashes)]) / min_shingles
            >= search.threshold
        ):
            document_hashes = _deduplicate_hashes(hashes_by_text[row])
            hit_indices = known.passing(document_hashes)
            hits = document_hashes[hit_indices].view(np.int64)
            deltas = _xor_deltas(document_hashes)[hit_indices]
            hit_arrays, signatures = results[row]
            hit_arrays.append(hits)
            for partition in same_width_partitions:
                if len(hits) / partition.fewest_shingles >= search.threshold:
                    bin_bits = partition.bin_bits(len(document_hashes), search)
                    signatures.append(
                        (
                            partition.size_class,
                            bin_bits,
                            hits[deltas >= np.uint64(1 << 64 - bin_bits)],
                        )
                    )
    return [
        (np.unique(np.concatenate(hit_arrays)), signatures) if signatures else None
        for hit_arrays, signatures in results
    ]


def _find_candidate_pairs(candidates_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the (``suspect``, ``item``) pairs that share a bin minimum at their size partitions' signature length."""
    signatures_df = candidates_df.select("suspect", inline("signatures"))
    document_minima_df = signatures_df.select(
        "suspect", "size_class", "bin_bits", explode("minima").alias("minimum")
    )
    entries = arrays_zip(col("shingles").alias("minimum"), col("gaps").alias("gap"))
    item_hashes_df = items_df.select("item", "size_class", inline(entries))
    joined_df = _salted_merge_join(
        document_minima_df, item_hashes_df, ["size_class", "minimum"], "suspect"
    )
    return materialize(
        joined_df.filter("shiftrightunsigned(gap, 64 - bin_bits) != 0")
        .select("suspect", "item")
        .distinct()
    )


def _salted_merge_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str], salt_source_col: str
) -> DataFrame:
    """Run a many-to-many join, salting skewed keys on the left and replicating their right rows for each salt value.

    Forces a sort-merge join because the stored size of arrays predicts their exploded size too poorly to broadcast.
    """
    skewed_keys_df = find_skewed_keys(
        left_df.groupBy(*join_keys).agg(count("*").alias("members")), join_keys
    )
    salt_values = explode(sequence(lit(0).cast("long"), coalesce("slices", lit(1)) - 1))
    replicated_df = (
        right_df.join(skewed_keys_df, join_keys, "left")
        .withColumn("slice", salt_values)
        .drop("slices")
    )
    return (
        with_salt(left_df, skewed_keys_df, join_keys, [salt_source_col])
        .join(replicated_df.hint("merge"), [*join_keys, "slice"])
        .drop("slice")
    )


def _xor_deltas(sorted_hashes: np.ndarray) -> np.ndarray:
    """XOR each hash with its predecessor. A hash is its bin's minimum if its delta is at least the bin width."""
    deltas = np.full(len(sorted_hashes), 2**64 - 1, np.uint64)
    np.bitwise_xor(sorted_hashes[1:], sorted_hashes[:-1], out=deltas[1:])
    return deltas


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[_xor_deltas(sorted_hashes) != 0]


def _group_hashes_by_text(
    row_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    return [
        hashes[start:end]
        for start, end in pairwise(
            np.searchsorted(row_indices, np.arange(num_texts + 1)).tolist()
        )
    ]
