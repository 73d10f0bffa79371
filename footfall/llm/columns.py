"""Shared column expressions and helpers for passing input columns through an operator."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NULL_ID_SENTINEL = 2**63 - 1


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(_WORD_PATTERN)), lit(0)).cast("long")


def document_key() -> Column:
    """Return the key that identifies and sorts documents: ``doc_id`` (nulls last), then a hash of ``text``.

    Rows with the same key are duplicates of one document.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return struct(doc_id.alias("id"), xxhash64("text").alias("text_hash"))


def assign_fold(num_folds: int) -> Column:
    """Assign a zero-based fold for held-out evaluation: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds


def pack_columns(df: DataFrame, **helper_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add ``helper_columns`` alongside."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in helper_columns.items()]
    )


def unpack_columns(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Reverse ``pack_columns`` and add ``result_columns``, replacing any input columns with the same names."""
    row = col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")
