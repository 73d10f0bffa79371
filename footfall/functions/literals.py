"""Helpers for literals that are too large to build element by element."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit, zeroifnull


def lookup_by_dense_key(values_by_key: Mapping[int, float], key: Column) -> Column:
    """Look up ``key`` in a mapping with dense integer keys, such as month indexes, returning zero if it is missing.

    Uses array indexing because a map literal needs a linear scan for every row. The array is sent to the JVM as a
    single JSON string, which Spark constant-folds.
    """
    min_key = min(values_by_key, default=0)
    max_key = max(values_by_key, default=0)
    values_json = json.dumps(
        [values_by_key.get(index, 0.0) for index in range(min_key, max_key + 1)]
    )
    return zeroifnull(get(from_json(lit(values_json), "array<double>"), key - min_key))
