"""Unit tests for parsers, code normalization, exact arithmetic and templates."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.support import evaluate_expression, collect_sorted_tuples
from tillhouse.functions import codes, exact, numbers, times
from tillhouse.functions.templates import render
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.session import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Return a helper that asserts a string column function maps each input to its expected value."""

    def check_cases(column_fn, cases):
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            assert (
                dict(
                    zip(
                        cases,
                        evaluate_expression(
                            spark, column_fn(col("value")), list(cases)
                        ),
                    )
                )
                == cases
            )

    return check_cases


def test_parses_numbers(check):
    valid = {
        "12": 12.0,
        "+.5": 0.5,
        "-3.": -3.0,
        "1.2e2": 120.0,
        "1E-2": 0.01,
        "\t7 \r\n": 7.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "1e",
        "1 2",
        "1,0",
        "$1",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
    ]
    java_only = ["5d", "5F", "0x1p3", "0X1P3", "\x005", "5\x00", "٣", "1" * 5000 + "x"]
    check(numbers.number, valid | dict.fromkeys(invalid + java_only))


def test_negative_zero_is_normalized_to_zero(check):
    check(lambda text: numbers.number(text).cast("string"), {"-0.00": "0.0"})


def test_integer_parsing_preserves_64_bit_precision(check):
    cases = {
        " 9223372036854775807 ": 2**63 - 1,
        "9223372036854775808": None,
        "1.0": None,
    }
    check(numbers.whole_number, cases)


def test_parses_currency_amounts(check):
    cases = {"$1,234.50": 1234.5, " $-5 ": -5.0, "$ 5": 5.0, "1,2,3": 123.0}
    check(
        numbers.money,
        cases | dict.fromkeys(["-$5", "$$9", "USD 25", "$", "?", "\t$5", ",$5"]),
    )


def test_parses_rates(check):
    cases = {"20%": 0.2, "0.2": 0.2, " 15 % ": 0.15, "2%0%": 0.2, "250": 250.0}
    check(numbers.rate, cases | dict.fromkeys(["%", "2%0", "?", "", None]))


def test_parses_timestamps(check):
    valid = {
        "01/02/2020 03:04": datetime(2020, 1, 2, 3, 4, tzinfo=UTC),
        "12/9/2023 9:35": datetime(2023, 12, 9, 9, 35, tzinfo=UTC),
        "2024-03-10 2:30": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        "0001-01-01 0:00": datetime(1, 1, 1, tzinfo=UTC),
    }
    unsupported = [
        "2020-01-02",
        "2020-01-02T03:04:05",
        "1/2/2020 3:04:05",
        "2020-1-02 3:04",
    ]
    out_of_range = [
        "2023-02-29 1:00",
        "13/1/2020 1:00",
        "1/2/2020 24:00",
        "2020-01-02 3:04:60",
    ]
    malformed = [
        " 1/2/2020 3:04",
        "1/2/2020 3:04\n",
        "001/2/2020 3:04",
        "1/2/0000 3:04",
        "",
        None,
    ]
    check(
        times.timestamp, valid | dict.fromkeys(unsupported + out_of_range + malformed)
    )


def test_date_parsing_prefers_month_first_for_dashes_and_day_first_for_slashes(check):
    valid = {
        "03-04-2020": date(2020, 3, 4),
        "03/04/2020": date(2020, 4, 3),
        "13-04-2020": date(2020, 4, 13),
        " 04/13/2020 ": date(2020, 4, 13),
        "2020-02-29": date(2020, 2, 29),
    }
    check(
        times.date,
        valid | dict.fromkeys(["3/4/2020", "2020-02-30", "2020-01-02 10:00", "?"]),
    )


def test_normalizes_segments_and_maps_region_keys(check):
    segments = {
        " cosumer ": "Consumer",
        "HO": "Home Office",
        "non-profit CLUB": "Non-profit Club",
    }
    check(
        lambda text: codes.normalize_code(text, codes.SEGMENT_ALIASES),
        segments | {" ": "", None: None},
    )
    check(codes.region_key, {"East": 1, "Central": 5, "east": 99, "": 99, None: 99})


def test_normalizes_ship_modes(check):
    cases = {
        "1st class": "First Class",
        "std (2nd attempt)": "Second Class",
        None: None,
    }
    check(
        codes.ship_mode,
        cases | {"same-day": "Same Day", " ": "Unknown", "by MULE": "By Mule"},
    )


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.decimals(-(10**7), 10**7, places=6), min_size=1, max_size=30),
        min_size=10,
        max_size=30,
    )
)
def test_totals_and_means_match_decimal_results_to_nearest_double(spark, groups):
    rows = [(key, float(value)) for key, group in enumerate(groups) for value in group]
    result_df = (
        create_local_dataframe(spark, rows, "key int, value double")
        .repartition(3)
        .groupBy("key")
        .agg(exact.total("value").alias("total"), count("*").alias("size"))
        .select(
            "key",
            "total",
            exact.safe_ratio("total", "size"),
            exact.round_for_display("total"),
        )
    )
    assert collect_sorted_tuples(result_df) == [
        (
            key,
            float(sum(group)),
            float(Fraction(sum(group)) / len(group)),
            float(sum(group).quantize(Decimal("0.01"), ROUND_HALF_UP)),
        )
        for key, group in enumerate(groups)
    ]


def test_total_does_not_accumulate_floating_point_error(spark):
    df = spark.range(3_000_000).select(lit(99_999.07).alias("value"))
    float_sum, exact_sum = df.agg(F.sum("value"), exact.total("value")).first()
    assert exact_sum == 299_997_210_000.0 != float_sum


@pytest.mark.parametrize(
    "values, expected",
    [([1e305, 1.0], 1e305), ([1e-9, 2e-9], 3e-9), ([1e17, 0.5, -1e17], 0.5)],
)
def test_totals_of_extreme_values(spark, values, expected):
    df = create_local_dataframe(spark, [(value,) for value in values], "value double")
    assert df.agg(exact.total("value")).first()[0] == pytest.approx(expected, rel=1e-12)


def test_total_of_all_null_column_is_null(spark):
    df = create_local_dataframe(spark, [(None,)], "value double")
    assert collect_sorted_tuples(
        df.agg(exact.total("value"), exact.total_or_zero("value"))
    ) == [(None, 0.0)]


def test_equal_ratios_are_equal_doubles(spark):
    df = create_local_dataframe(
        spark, [(0.1, 0.3), (1.0, 3.0), (1.0, 0.0)], "part double, whole double"
    )
    assert collect_sorted_tuples(df.select(exact.safe_ratio("part", "whole"))) == [
        (None,),
        (1 / 3,),
        (1 / 3,),
    ]


def test_templates_insert_text_verbatim(spark):
    texts = evaluate_expression(
        spark, render("{{x}} 5% {value}"), ["{value} %s \\1 $0", "", None]
    )
    assert texts == ["{x} 5% {value} %s \\1 $0", "{x} 5% ", "{x} 5% unknown"]


def test_templates_format_fixed_decimal_places(spark):
    values = [1.005, -1.005, -0.001, 1.25e7, 1e40, None]
    texts = evaluate_expression(spark, render("{value:.2f}"), values, "double")
    assert texts == [
        "1.01",
        "-1.01",
        "0.00",
        "12500000.00",
        "1" + "0" * 40 + ".00",
        "unknown",
    ]


@pytest.mark.parametrize("template", ["{}", "{value:>10}"])
def test_templates_reject_unsupported_placeholders(spark, template):
    with pytest.raises(ValueError):
        render(template)
