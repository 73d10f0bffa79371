"""Bloom filters that isolate the few rows of a large table a join or aggregation needs, so the rest avoid a shuffle."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from footfall.session import BROADCAST_ROWS, get_size_limit
from footfall.sources.scratch import materialize

_WORDS_PER_BLOCK = 16
_BITS_PER_KEY = 10
_HASHES_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the candidate rows flagged by ``with_bloom_filter_flag`` and the remaining rows."""
    flagged = with_bloom_filter_flag(df, keys, "_candidate")
    is_candidate = col("_candidate")
    return flagged.filter(is_candidate).drop("_candidate"), flagged.filter(
        ~is_candidate
    ).drop("_candidate")


def with_bloom_filter_flag(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is true for every row that matches ``keys``, with a false positive rate of about 2%.

    Matching is null-safe, and rows with equal keys get the same flag. The keys are broadcast as a Bloom filter of
    bounded size. Exceeding its capacity raises the false positive rate but never causes false negatives.
    """
    keys = keys.select(
        *[col(name).cast(df.schema[name].dataType) for name in keys.columns]
    )
    required_blocks = math.ceil(keys.count() * _BITS_PER_KEY / (64 * _WORDS_PER_BLOCK))
    num_blocks = max(
        min(required_blocks, get_size_limit(df.sparkSession, BROADCAST_ROWS) // 2), 1
    )

    key_hash = xxhash64(*keys.columns)
    bit_positions = [
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_HASHES_PER_KEY)
    ]
    mask = reduce(
        _bitwise_or,
        [call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions],
    )
    word_index = shiftrightunsigned(key_hash, 6 * _HASHES_PER_KEY) % (
        num_blocks * _WORDS_PER_BLOCK
    )
    block = floor(word_index / _WORDS_PER_BLOCK)
    slot = (word_index % _WORDS_PER_BLOCK).cast("int")

    key_masks = keys.repartition(block).select(
        block.alias("_block"), slot.alias("slot"), mask.alias("mask")
    )
    words = [
        bit_or(when(col("slot") == i, col("mask")).otherwise(0))
        for i in range(_WORDS_PER_BLOCK)
    ]
    bloom_filter = materialize(
        key_masks.groupBy("_block").agg(array(*words).alias("_words"))
    )
    is_candidate = get("_words", slot).bitwiseAND(mask).eqNullSafe(mask)
    return df.join(broadcast(bloom_filter), block == col("_block"), "left").select(
        *df.columns, is_candidate.alias(flag_col)
    )


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)
