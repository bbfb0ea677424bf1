"""Parse dates and timestamps from feed strings, and derive calendar keys.

All values are in UTC, regardless of the session time zone. Malformed input returns null.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    lpad,
    make_date,
    regexp_replace,
    struct,
    timestamp_micros,
    timestamp_seconds,
    trim,
    unix_seconds,
    when,
)

# The formats that the regional systems use, in order of preference.
TIME_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd H:mm", "yyyy-MM-dd H:mm:ss")
DATE_FORMATS = ("yyyy-MM-dd", "MM-dd-yyyy", "dd-MM-yyyy", "dd/MM/yyyy", "MM/dd/yyyy")

_FIELD_PATTERNS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>0[1-9]|1[0-2])",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "HH": r"\d\d",
    "H": r"\d\d?",
    "mm": r"\d\d",
    "ss": r"\d\d",
}

_SECONDS_PER_DAY = 86_400
_MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000
_MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999


def _to_iso_string(text: Column, time_format: str) -> Column:
    """Reorder the date part to year-month-day; return null unless the text fully matches the format.

    Casting the result is about twice as fast as Spark's pattern parser, which would also accept
    extra digits and incur the cost of an exception for every value in another format.
    """

    def to_regex(fmt: str) -> str:
        return re.sub(r"([A-Za-z])\1*", lambda match: _FIELD_PATTERNS[match[0]], fmt)

    date_format = time_format.partition(" ")[0]
    iso_text = text
    if date_format != "yyyy-MM-dd":
        iso_text = regexp_replace(
            text, rf"\A{to_regex(date_format)}", "${year}-${month}-${day}"
        )
    return when(text.rlike(rf"\A{to_regex(time_format)}\z"), iso_text)


def timestamp(text: Column, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """Parse the entire, untrimmed text as a UTC timestamp using the first matching format."""
    candidates = [
        _to_iso_string(text, time_format).try_cast("timestamp_ntz")
        for time_format in formats
    ]
    since_epoch = coalesce(*candidates) - expr("timestamp_ntz'1970-01-01'")
    return timestamp_seconds(since_epoch.cast("bigint"))


def parse_date_with_format(text: Column, date_format: str) -> Column:
    """Parse the entire text as a date in the given format."""
    return _to_iso_string(text, date_format).try_cast("date")


def date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the trimmed text as a date using the first matching format."""
    trimmed = trim(text)
    return coalesce(
        *[parse_date_with_format(trimmed, date_format) for date_format in formats]
    )


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)


def year_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    year = F.year(date_col).cast("string")
    month = F.month(date_col).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month, 2, "0"))


def month_index(date_col: Column) -> Column:
    """Return the number of months since January of year 0, for month arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(months: Column) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    return make_date(floor(months / 12).cast("int"), months % 12 + 1, lit(1))


def infer_epoch_time(value: Column) -> Column:
    """Convert a decimal epoch time to a struct of its ``unit`` and integer ``microseconds``.

    The unit is inferred from the magnitude. Magnitudes up to 1e8 are implausible and return null.
    """

    def build_candidate(unit: str, threshold: int, microseconds: Column) -> Column:
        floored_micros = floor(microseconds).try_cast("bigint").alias("microseconds")
        return when(
            F.abs(value) > threshold, struct(lit(unit).alias("unit"), floored_micros)
        )

    # The narrowing casts reserve precision for the products, which Spark would otherwise round.
    return coalesce(
        build_candidate("ns", 10**17, floor(value) / 1000),
        build_candidate("us", 10**14, value),
        build_candidate("ms", 10**11, value.try_cast("decimal(32,17)") * 1000),
        build_candidate("s", 10**8, value.try_cast("decimal(29,17)") * 1_000_000),
    )


def from_microseconds(microseconds: Column) -> Column:
    """Convert epoch microseconds to a timestamp, returning null outside the years 1 to 9999."""
    in_range = microseconds.between(_MIN_TIMESTAMP_MICROS, _MAX_TIMESTAMP_MICROS)
    return when(in_range, timestamp_micros(microseconds))
