"""Streaming and incremental jobs match the batch plans' results across restarts and replays."""

from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tillhouse.jobs import product_monthly
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import KeySet
from tillhouse.plans import quality, silver, star
from tillhouse.queries.inputs import open_tables
from tillhouse.session import settings
from tillhouse.streaming import customers, orders, returns, revenue
from tillhouse.streaming.quality import (
    DAILY_QUALITY,
    conform_stream,
    get_live_table_names,
    monitor_quality,
)


@pytest.fixture
def tables(spark, data_dirs):
    return open_tables(spark, data_dirs["awkward"])


@pytest.fixture
def stream(spark, tables, data_dirs, tmp_path):
    """Return a factory that streams a feed's edge-case rows in three out-of-order micro-batches."""

    def make_stream(feed: str):
        raw_table = pq.read_table(f"{data_dirs['awkward']}/raw_{feed}.parquet")
        source_dir = tmp_path / feed
        source_dir.mkdir()
        for batch in range(3):
            pq.write_table(
                raw_table.take(list(range(batch, len(raw_table), 3))),
                source_dir / f"{batch}.parquet",
            )
        reader = spark.readStream.schema(tables.read(f"bronze_{feed}").schema)
        return reader.option("maxFilesPerTrigger", 1).parquet(str(source_dir))

    return make_stream


def test_every_line_is_appended_to_exactly_one_table(
    tables, warehouse, stream, run_with_stop
):
    lines_stream = stream("transactions")
    run_with_stop(
        lambda: conform_stream(silver.TRANSACTIONS, lines_stream, warehouse),
        after_write=3,
    )
    accepted_df, rejected_df = map(
        warehouse.read, get_live_table_names(silver.TRANSACTIONS)
    )
    assert collect_sorted_tuples(
        accepted_df.drop("loaded_at")
    ) == collect_sorted_tuples(tables.read("silver_transactions"))
    assert collect_sorted_tuples(
        rejected_df.drop("evaluated_at")
    ) == collect_sorted_tuples(tables.read("quarantine_transactions"))
    outcomes = collect_dicts(quality.line_outcomes(accepted_df, rejected_df))
    assert (
        sum(row["row_count"] for row in outcomes)
        == tables.read("bronze_transactions").count()
    )


def test_daily_reject_rates_include_late_rows(tables, warehouse, stream, run_with_stop):
    streams = {entity.name: stream(entity.name) for entity in silver.ENTITIES}
    run_with_stop(lambda: monitor_quality(streams, warehouse), after_write=2)
    validation_df = union_by_name(
        quality.validation_results(entity, tables.staged(entity))
        for entity in silver.ENTITIES
    )
    assert collect_sorted_tuples(
        warehouse.read(DAILY_QUALITY)
    ) == collect_sorted_tuples(quality.daily_reject_rates(validation_df))


@pytest.mark.parametrize("after_write", [3, 4])
def test_monthly_revenue_counts_an_order_once(
    tables, warehouse, stream, run_with_stop, after_write
):
    lines_stream = stream("transactions")
    silver_dfs = tables.read_all("silver_orders", "silver_customers")
    inputs = (
        lines_stream,
        orders.stream_static_customer_orders(*silver_dfs, warehouse),
        silver_dfs[1],
    )
    run_with_stop(
        lambda: revenue.track_monthly_revenue(*inputs, warehouse), after_write
    )
    expected_df = tables.read("agg_monthly_revenue_by_region")
    assert collect_sorted_tuples(
        revenue.read_monthly_revenue(warehouse)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("after_write", [3, 4])
def test_returns_join_orders_regardless_of_arrival_order(
    tables, warehouse, stream, run_with_stop, after_write
):
    streams = stream("returns"), stream("orders")
    run_with_stop(
        lambda: returns.match_returns_with_orders(*streams, warehouse), after_write
    )
    expected_df = tables.read("silver_returns").join(
        tables.read("silver_orders"), "order_id"
    )
    columns = ("order_id", "customer_id", "vendor_id", "return_date", "refund_amount")
    assert collect_sorted_tuples(
        warehouse.read(returns.MATCHES), *columns
    ) == collect_sorted_tuples(expected_df, *columns)


def test_customer_is_flagged_high_risk_at_fifth_earliest_return(
    tables, warehouse, stream, run_with_stop
):
    returns_stream = stream("returns")
    silver_dfs = tables.read_all("silver_orders", "silver_customers")
    customer_orders = orders.track_customer_orders(
        stream("orders"), stream("customers"), warehouse
    )
    run_with_stop(
        lambda: returns.track_returners(returns_stream, customer_orders, warehouse),
        after_write=2,
    )

    returns_by_customer = defaultdict(list)
    matched_df = tables.read("silver_returns").join(
        star.customer_orders(*silver_dfs), "order_id"
    )
    for row in collect_dicts(matched_df):
        returns_by_customer[row["customer_id"], row["region_key"]].append(row)
    expected = [
        {
            "customer_id": customer_id,
            "region_key": region_key,
            "return_count": len(rows),
            "total_refund_amount": sum(row["refund_amount"] for row in rows),
            "reached_at": sorted(row["ingested_at"] for row in rows)[4],
        }
        for (customer_id, region_key), rows in returns_by_customer.items()
        if len(rows) >= 5
    ]
    assert expected
    assert_same_rows(
        collect_dicts(returns.read_high_risk_returners(warehouse)), expected
    )


def test_upsert_ignores_late_arriving_older_registration(
    tables, warehouse, stream, run_with_stop
):
    customers_stream = stream("customers")
    run_with_stop(
        lambda: customers.upsert_customers(customers_stream, warehouse), after_write=2
    )

    registrations_df = star.dim_customer(
        tables.read("silver_customers"), "ingested_at", "source_file"
    )
    attributes = tables.read("dim_customer").columns
    oldest_first = collect_sorted_tuples(
        registrations_df, "ingested_at", "source_file", *attributes
    )
    latest_by_customer = {
        values[0]: (*values, updated_at) for updated_at, _, *values in oldest_first
    }
    assert collect_sorted_tuples(customers.read_current_customers(warehouse)) == sorted(
        latest_by_customer.values()
    )


def test_product_monthly_matches_full_rebuild_after_each_run(
    spark, tables, warehouse, tmp_path, run_with_stop
):
    for days in (-1, 120, 250, 400):
        cutoff = samples.START_TIME + timedelta(days=days)
        run_with_stop(
            lambda: product_monthly.update_product_monthly(tables, warehouse, cutoff), 1
        )
        ingested_tables = {
            name: [row for row in rows if row["ingested_at"] <= cutoff]
            for name, rows in samples.generate_edge_case_tables(seed=1).items()
            if name.startswith("raw_")
        }
        rebuilt_tables = open_tables(
            spark, samples.write_dataset(tmp_path / f"day {days}", **ingested_tables)
        )
        expected_df = rebuilt_tables.read("agg_product_region_monthly")
        assert collect_sorted_tuples(
            product_monthly.read_product_monthly(warehouse)
        ) == collect_sorted_tuples(expected_df)


def test_large_run_writes_snapshot_and_small_run_writes_only_changes(
    spark, warehouse, tmp_path
):
    days = [samples.START_TIME + timedelta(days=offset) for offset in range(3)]
    products_by_day = [["P1", "P2", None], ["P2", "P2", "P3", " "], ["P3"]]
    input_dir = samples.write_dataset(
        tmp_path / "inputs",
        raw_customers=[samples.make_customer(), samples.make_customer(None)],
        raw_orders=[
            samples.order(),
            samples.order(None),
            samples.order(ingested_at=days[1]),
        ],
        raw_transactions=[
            samples.line(order_id, product_id=product_id, ingested_at=day)
            for day, product_ids in zip(days, products_by_day)
            for product_id in product_ids
            for order_id in ("O1", None)
        ],
    )

    def update_and_read(cutoff):
        product_monthly.update_product_monthly(
            open_tables(spark, input_dir), warehouse, cutoff
        )
        stored_df = product_monthly.read_product_monthly(warehouse)
        return stored_df.select("product_id", "total_sales", "order_count")

    assert collect_sorted_tuples(update_and_read(days[0])) == [
        ("P1", 10.0, 1),
        ("P2", 10.0, 1),
    ]
    snapshot_df = update_and_read(days[1])
    assert collect_sorted_tuples(snapshot_df) == [
        ("P1", 20.0, 1),
        ("P2", 60.0, 1),
        ("P3", 20.0, 1),
    ]
    assert "Exchange" not in get_executed_plan(snapshot_df)
    assert collect_sorted_tuples(update_and_read(days[2])) == [
        ("P1", 20.0, 1),
        ("P2", 60.0, 1),
        ("P3", 40.0, 1),
    ]
    changes_df = spark.read.parquet(
        f"{warehouse.folder(product_monthly.TABLE_NAME)}/changes"
    )
    assert collect_sorted_tuples(changes_df, "product_id") == [("P3",)]


@pytest.mark.parametrize("bound, is_shuffled", [(200, False), (0, True)])
def test_many_new_orders_alone_do_not_shuffle_existing_lines(
    spark, warehouse, tmp_path, monkeypatch, bound, is_shuffled
):
    next_day = samples.START_TIME + timedelta(days=1)
    new_ids = [None, *(f"N{i}" for i in range(20))]
    input_dir = samples.write_dataset(
        tmp_path / "inputs",
        raw_customers=[samples.make_customer()],
        raw_orders=[
            *map(samples.order, ["closed", "late line", None]),
            *(
                samples.order(order_id, ingested_at=next_day)
                for order_id in ["late order"] * 2 + new_ids
            ),
        ],
        raw_transactions=[
            *map(samples.line, ["closed", "late line", "late order", None]),
            *(
                samples.line(order_id, ingested_at=next_day)
                for order_id in ["late line", *new_ids]
            ),
        ],
    )
    captured_dfs = []
    original_rows_of = KeySet.rows_of

    def spy_rows_of(key_set, df):
        captured_dfs.append(original_rows_of(key_set, df))
        return captured_dfs[-1]

    monkeypatch.setattr(KeySet, "rows_of", spy_rows_of)
    monkeypatch.setattr(product_monthly, "KeySet", lambda keys: KeySet(keys, bound))
    for cutoff in (samples.START_TIME, next_day):
        product_monthly.update_product_monthly(
            open_tables(spark, input_dir), warehouse, cutoff
        )

    stored_df = product_monthly.read_product_monthly(warehouse)
    assert collect_sorted_tuples(stored_df, "total_sales", "order_count") == [
        (250.0, 23)
    ]
    (lines_df,) = (df for df in captured_dfs if "sales" in df.columns)
    no_auto_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_auto_broadcast_conf):
        assert (
            "Exchange hashpartitioning" in get_executed_plan(lines_df)
        ) == is_shuffled


def test_unmapped_region_name_change_propagates_to_unchanged_rows(
    spark, warehouse, tmp_path
):
    next_day = samples.START_TIME + timedelta(days=1)
    input_dir = samples.write_dataset(
        tmp_path / "inputs",
        raw_customers=[
            samples.make_customer("C1", region="Moon"),
            samples.make_customer("C2", region="Atoll", ingested_at=next_day),
        ],
        raw_orders=[samples.order()],
        raw_transactions=[samples.line()],
    )
    for cutoff, region_name in ((samples.START_TIME, "Moon"), (next_day, "Atoll")):
        product_monthly.update_product_monthly(
            open_tables(spark, input_dir), warehouse, cutoff
        )
        stored_df = product_monthly.read_product_monthly(warehouse)
        assert collect_sorted_tuples(
            stored_df, "region_name", "total_sales", "order_count"
        ) == [(region_name, 10.0, 1)]
