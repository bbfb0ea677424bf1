"""Render text templates from each row's columns, entirely in the JVM."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    to_json,
    when,
)

NULL_PLACEHOLDER = "unknown"


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format to ``decimals`` places, rounding half away from zero, with no grouping or exponent."""
    decimal_text = value.try_cast(f"decimal(38,{decimals})").cast("string")
    overflow_fallback = when(value.isNotNull(), format_string(f"%.{decimals}f", value))
    return coalesce(decimal_text, overflow_fallback)


def render(template: str) -> Column:
    """Replace each ``{column}`` or ``{column:.2f}`` in the template with the row's value.

    Values are inserted verbatim and nulls render as ``unknown``, so the result is never null.
    """
    parts = []
    for literal, name, spec, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(coalesce(_format_field(name, spec), lit(NULL_PLACEHOLDER)))
    return concat(*parts)


def _format_field(name: str, spec: str) -> Column:
    if not name:
        raise ValueError("Every template field must name a column.")
    if not spec:
        return col(name).cast("string")
    precision_match = re.fullmatch(r"\.(\d)f", spec)
    if precision_match is None:
        raise ValueError(
            f"Field {name!r} has format {spec!r}; only the form '.2f' is supported."
        )
    return format_fixed_point(col(name).cast("double"), int(precision_match[1]))


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct or array to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
