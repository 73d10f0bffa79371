"""String expressions shared by the cleansing and validation jobs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_replace,
    substr,
    translate,
    when,
)

# The source prefixes every location with a line feed, a comma, two spaces and another line feed.
LOCATION_PREFIX_LENGTH = 5


def clean_location(raw: Column | str) -> Column:
    """Strip the fixed-length location prefix regardless of its content. Not idempotent: apply once, to raw text."""
    return substr(raw, lit(LOCATION_PREFIX_LENGTH + 1))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if there are none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def to_format_pattern(text: Column | str) -> Column:
    """Return a value's format pattern: ``9`` per digit, ``A`` per uppercase run and ``a`` per lowercase run."""
    digits_masked = translate(concat(text, lit("")), "012345678", "999999999")
    return regexp_replace(
        regexp_replace(digits_masked, r"\p{Lu}+", "A"), r"\p{Ll}+", "a"
    )
