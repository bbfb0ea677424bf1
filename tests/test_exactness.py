"""Test that numeric precision is preserved across scales and magnitudes."""

import hashlib
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests import samples
from tests.support import evaluate_expression, collect_sorted_tuples
from tillhouse.functions import exact, numbers
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.queries import executive, gold


def write_adhoc_extract(tmp_path, **columns):
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    numbered_rows = [{"row_no": row_no, **row} for row_no, row in enumerate(rows)]
    return samples.write_dataset(tmp_path, adhoc_extract=numbered_rows)


def sales(tmp_path, lines):
    return samples.write_dataset(
        tmp_path,
        raw_customers=[samples.make_customer()],
        raw_orders=[samples.order()],
        raw_transactions=[
            samples.line(sales=amount, product_id=product_id)
            for product_id, amount in lines
        ],
    )


def test_sums_of_high_precision_and_large_values_round_to_nearest_double(spark):
    rng = random.Random(0)
    groups = [
        [Decimal(rng.randint(-(10**13), 10**13)).scaleb(-scale) for _ in range(size)]
        for scale in range(19)
        for size in (1, 2, 50)
    ]
    rows = [
        (group_id, float(value))
        for group_id, group in enumerate(groups)
        for value in group
    ]
    df = create_local_dataframe(spark, rows, "number int, value double").repartition(3)
    totals = collect_sorted_tuples(df.groupBy("number").agg(exact.total("value")))
    assert [total for _, total in totals] == [float(sum(group)) for group in groups]


def test_high_precision_values_multiply_and_divide_exactly(spark):
    assert evaluate_expression(
        spark, exact.multiply("value", "3"), [1.1000001], "double"
    ) == [3.3000003]
    ratios = evaluate_expression(
        spark,
        exact.safe_ratio("value", "1.0000005E0"),
        [0.2000001, 0.7000003],
        "double",
    )
    assert ratios == [0.2, 7000003 / 10000005]


def test_equal_high_precision_sums_have_same_rank(spark, tmp_path):
    lines = [
        ("A", "1"),
        ("B", "1.1000001"),
        ("B", "2.2000003"),
        ("C", "3.3000004"),
        ("C", "0"),
    ]
    ranked_df = executive.slow_moving_products(spark, sales(tmp_path, lines))
    assert collect_sorted_tuples(ranked_df, "product_id", "sales_pct_rank_low") == [
        ("A", 0),
        ("B", 0.5),
        ("C", 0.5),
    ]


def test_doubles_format_as_shortest_round_trip_string(spark):
    texts = [
        "0.0",
        "12.5",
        "1.25E7",
        "1.0E-4",
        "2.0E23",
        "-1.0E23",
        "2.82879384806159E17",
    ]
    texts += ["1.2345678901234568E20", "9.007199254740992E15"]
    format_expr = numbers.shortest_text(col("value"))
    assert (
        evaluate_expression(spark, format_expr, [*map(float, texts)], "double") == texts
    )


def test_sales_line_keys_do_not_depend_on_java_version(spark, tmp_path):
    keys = collect_sorted_tuples(
        gold.fact_sales(spark, sales(tmp_path, [("P1", "2e23")])), "sales_line_key"
    )
    assert keys == [(hashlib.sha256(b"O1|P1|2.0E23|1.0|0.0").hexdigest(),)]
