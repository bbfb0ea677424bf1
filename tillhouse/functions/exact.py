"""Decimal-exact sums and quotients of double columns.

A floating-point sum depends on row order, so ties, thresholds and rounding could change between
runs. Casting each value to a decimal makes the sum deterministic at several times the cost.
These functions instead scale values to integer millionths, which doubles add exactly, and fall back
to decimals only for the rare values with more decimal places. They return the double nearest to the
result computed exactly to 18 decimal places. These results can be compared, rounded and summed
again like the decimals they represent.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit


def _is_exact_at_scale_sql(value: str, scale_factor: str) -> str:
    return f"rint(({value}) * {scale_factor}) / {scale_factor} = ({value})"


def _scale_value_sql(value: str, scale_factor: str) -> str:
    """Build SQL for ``value * scale_factor``, removing rounding error from integer products."""
    return f"if({_is_exact_at_scale_sql(value, scale_factor)}, rint(({value}) * {scale_factor}), ({value}) * {scale_factor})"


@cache
def total(value: str, where: str | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``; return null if there are no non-null values.

    Whole units, millionths and remainders are summed separately so that none exceeds a double's
    53 bits of integer precision. Both arguments are column names or SQL expressions.
    """
    value = f"if({where}, {value}, NULL)" if where else f"({value})"
    millionths = f"rint(({value} - rint({value})) * 1E6)"
    is_below_precision = f"abs({value}) < 1E-18"
    use_fast_path = f"{is_below_precision} OR abs({value}) < 1E9 AND {_is_exact_at_scale_sql(value, '1E6')}"
    remainder = (
        f"try_cast({value} AS decimal(34, 18)) - try_cast(rint({value}) AS decimal(16, 0))"
        f" - try_cast({millionths} / 1E6 AS decimal(6, 6))"
    )
    units_sum = f"sum(rint({value}))"
    millionths_sum = f"sum(if({is_below_precision}, {value} * 1E6, {millionths}))"
    remainder_sum = f"sum(if({use_fast_path}, NULL, rint(double({remainder}) * 1E18)))"
    decimal_sum = (
        f"try_cast(try_cast({remainder_sum} AS decimal(19, 0)) * 1E-18BD AS decimal(19, 18))"
        f" + try_cast({millionths_sum} AS decimal(17, 0)) * 1E-6BD + try_cast({units_sum} AS decimal(19, 0))"
    )
    double_sum = f"if(abs({units_sum}) < 1E19, ({units_sum} * 1E6 + {millionths_sum}) / 1E6, {units_sum})"
    return expr(f"coalesce(double({decimal_sum}), {double_sum})")


def total_or_zero(value: str, where: str | None = None) -> Column:
    """Sum like ``total``, but return 0 instead of null when there are no values."""
    return coalesce(total(value, where), lit(0.0))


def multiply(value: str, count: str) -> Column:
    """Return the decimal-exact product of ``value`` and the integer ``count``."""
    double_product = f"{_scale_value_sql(value, '1E6')} * ({count}) / 1E6"
    decimal_product = (
        f"try_cast({value} AS decimal(27, 18)) * try_cast({count} AS decimal(10, 0))"
    )
    use_fast_path = _is_exact_at_scale_sql(value, "1E6")
    return expr(
        f"coalesce(if({use_fast_path}, NULL, double({decimal_product})), {double_product})"
    )


def safe_ratio(numerator: str, denominator: str, factor: int = 1) -> Column:
    """Return ``factor * numerator / denominator``, or null if the denominator is not positive."""
    # Scale both operands by the largest power of ten that keeps the larger one within 13 digits.
    magnitude = f"ceil(least(log10(greatest(abs({numerator}), {denominator})), 7))"
    scale_factor = f"pow(10, least(13 - {magnitude}, 18))"
    quotient = f"{_scale_value_sql(numerator, scale_factor)} * {factor} / {_scale_value_sql(denominator, scale_factor)}"
    return expr(f"if(({denominator}) > 0, {quotient}, NULL)")


def safe_percent(part: str, whole: str) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is not positive."""
    return safe_ratio(part, whole, factor=100)


def round_for_display(value: Column | str, decimals: int = 2) -> Column:
    """Round a value half away from zero for display, replacing null with 0."""
    return coalesce(F.round(value, decimals), lit(0.0))
