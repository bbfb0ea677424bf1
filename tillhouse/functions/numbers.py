"""Parse numbers from feed strings. Malformed input returns null, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    left,
    length,
    lit,
    ltrim,
    nanvl,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    substr,
    substring,
    trim,
    when,
)

# A cast alone would also accept "NaN", "5d" and hexadecimal literals.
NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"
_NUMBER_PARTS_PATTERN = r"\A\s*+[+-]?+(\d*+)\.?+(\d*+)(?:[eE]([+-]?+\d++))?"


def number(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    value = when(
        _is_safe_to_cast(text) | text.rlike(NUMBER_PATTERN), text.try_cast("double")
    )
    # The modulo turns only an overflow like 1e999 into NaN, and adding zero normalizes -0 to 0.
    return nanvl(value % math.inf + 0.0, lit(None))


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer losslessly, rejecting decimal points and exponents."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def extract_significand(text: Column) -> tuple[Column, Column]:
    """Return the digits without leading or trailing zeros, and the decimal point's position.

    ``120`` gives ``12`` and 3, ``0.05`` gives ``5`` and -1, and zero gives an empty string and 0.
    """
    integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    unpadded = ltrim(concat(integer_part, fraction), lit("0"))
    shift = when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    point_position = length(unpadded) - length(fraction) + shift
    return rtrim(unpadded, lit("0")), when(unpadded == "", 0.0).otherwise(
        point_position
    )


def decimal(text: Column, scale: int) -> Column:
    """Parse a number as a decimal with precision 38 and the given ``scale``.

    A value like ``0e-99999999`` short-circuits to zero; rounding it as a decimal would take minutes.
    """
    value = number(text)
    numeric_text = when(value == 0, "0").when(value.isNotNull(), text)
    return numeric_text.try_cast(f"decimal(38,{scale})")


def parse_unrounded_decimal(text: Column) -> Column:
    """Parse a number below 1e21 as a decimal, preserving floor and comparison results.

    Digits beyond the 16th decimal place are truncated, never rounded, and replaced by a sticky 1.
    """
    digits, point_position = extract_significand(text)
    max_digits = (point_position + 16).try_cast("int")
    prefix = when(number(text) < 0, "-0.").when(number(text) >= 0, "0.")
    suffix = when(length(digits) > max_digits, "1E").otherwise("E")
    return decimal(
        concat(
            prefix, left(digits, max_digits), suffix, (max_digits - 16).cast("string")
        ),
        17,
    )


def shortest_text(value: Column) -> Column:
    """Format a double as its shortest round-trip string, e.g. ``12.5``, ``1.0E-4`` or ``2.0E23``.

    Java before version 19 prints extra digits for some very large and very small values.
    """
    candidates = [format_string(f"%.{decimals}e", value) for decimals in (14, 15)]
    round_trip_text = coalesce(
        *(
            when(candidate.cast("double") == value, candidate)
            for candidate in candidates
        )
    )
    shortened = regexp_replace(round_trip_text, r"(\.\d+?)0*e\+?(-?)0*", "$1E$2")
    is_extreme = (value != 0) & ~F.abs(value).between(1e-3, 1e15)
    return coalesce(when(is_extreme, shortened), value.cast("string"))


def money(text: Column) -> Column:
    """Parse an amount with an optional leading dollar sign and thousands separators."""
    trimmed = trim(text)
    amount_text = when(trimmed.startswith("$"), substr(trimmed, lit(2))).otherwise(
        trimmed
    )
    return number(replace(amount_text, lit(",")))


def rate(text: Column) -> Column:
    """Parse a rate written either as a fraction (``0.2``) or as a percentage (``20%``)."""
    is_percentage = trim(text).endswith("%")
    numeric_text = when(is_percentage, replace(text, lit("%"))).otherwise(text)
    return number(numeric_text) / when(is_percentage, 100.0).otherwise(1.0)


def _is_safe_to_cast(text: Column) -> Column:
    """Check whether the text is unpadded, ends in a digit and is not hexadecimal.

    Nearly every value passes these checks, skipping the much more expensive regex match.
    """
    ends_in_digit = substring(text.cast("binary"), -1, 1).between(b"0", b"9")
    return (text >= "+") & ends_in_digit & ~text.contains("x") & ~text.contains("X")
