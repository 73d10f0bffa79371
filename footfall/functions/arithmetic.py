"""Safe arithmetic: undefined results are null rather than an error or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero."""
    return try_divide(numerator, denominator) * 100


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or zero if there are none."""
    return coalesce(F.sum(value), lit(0))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite floating-point values with null."""
    return when(F.abs(value) < float("inf"), value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant.

    On a constant column, Spark's ``corr`` either raises or correlates the rounding error from merging per-task means.
    """
    both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        both_have_variance, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    )
