"""Dates and hours in the source's wall-clock text, such as ``2021-03-04T17:00:00.000``.

Nothing here passes through the session time zone, so daylight saving never moves or drops an hour.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    expr,
    isnotnull,
    lit,
    make_dt_interval,
    month,
    regexp_replace,
    regexp_substr,
    replace,
    substring,
    unix_date,
    weekday,
    when,
    year,
)

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTH_NAMES = "January February March April May June July August September October November December".split()
HOURS_PER_DAY = 24

_DATE_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_WHOLE_HOUR_PATTERN = _DATE_PREFIX_PATTERN + r"T(?:[01]\d|2[0-3]):00:00\.000\z"
_DATE_KEY_PATTERN = r"^(?!0000)\d{8}\z"


def leading_date(text: Column | str) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, returning null if invalid."""
    return regexp_substr(text, lit(_DATE_PREFIX_PATTERN)).try_cast("date")


def parse_hour_timestamp(text: Column | str) -> Column:
    """Parse an exact ``yyyy-MM-ddTHH:00:00.000`` string as a ``timestamp_ntz``, returning null if invalid."""
    return regexp_substr(text, lit(_WHOLE_HOUR_PATTERN)).try_cast("timestamp_ntz")


def date_key(text: Column | str) -> Column:
    """Build the ``yyyyMMdd`` warehouse key by removing hyphens from the first ten characters, without validation."""
    return replace(substring(text, 1, 10), lit("-"))


def date_from_key(key: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` key as a date, returning null if invalid."""
    digits = regexp_substr(key, lit(_DATE_KEY_PATTERN))
    return regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def day_type(day: Column | str) -> Column:
    """Return ``Weekend`` if the day name contains ``Saturday`` or ``Sunday``, else ``Weekday``; null for null input."""
    is_weekend = contains(day, lit("Saturday")) | contains(day, lit("Sunday"))
    return when(is_weekend, "Weekend").when(isnotnull(day), "Weekday")


def day_name(date: Column | str) -> Column:
    """Return the full English name of the date's weekday."""
    return lit(DAY_NAMES)[weekday(date)]


def month_name(date: Column | str) -> Column:
    """Return the full English name of the date's month."""
    return lit(MONTH_NAMES)[month(date) - 1]


def to_month_index(date: Column | str) -> Column:
    """Convert a date to an index that increases by one per calendar month."""
    return year(date) * 12 + month(date)


def to_epoch_hour(date: Column | str, hour_of_day: Column) -> Column:
    """Convert a date and hour to wall-clock hours since 1970-01-01 00:00."""
    return unix_date(date).cast("long") * HOURS_PER_DAY + hour_of_day


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a ``to_epoch_hour`` value to a ``timestamp_ntz``."""
    return expr("timestamp_ntz'1970-01-01 00:00:00'") + make_dt_interval(
        hours=epoch_hour.cast("int")
    )
