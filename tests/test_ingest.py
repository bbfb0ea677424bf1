"""Test bronze ingestion and gold refresh. All files are synthetic, some deliberately malformed."""

import io
import json
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.support import collect_sorted_tuples
from tillhouse.jobs import deliveries
from tillhouse.jobs.refresh import refresh
from tillhouse.plans import quality
from tillhouse.sources import json_records, landing
from tillhouse.sources.bronze import BronzeTables
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.feeds import FEEDS
from tillhouse.streaming.ingest import ingest

ORDER_HEADER = "order_id,customer_id,vendor_id,ship_mode,order_purchase_date\n"


@pytest.fixture
def land(tmp_path):
    """Return a helper that writes files by relative path to a landing zone and returns its root."""
    landing_dir = tmp_path / "landing zone [1]"
    landing_dir.mkdir()

    def write_files(files: dict[str, str]) -> str:
        for path, text in files.items():
            (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / path).write_bytes(text.encode())
        return str(landing_dir)

    return write_files


def test_each_csv_file_is_parsed_with_its_own_header(warehouse, land):
    special_path = "R 1/a+b 100% {é} [x]*/vendors.csv"
    files = {
        special_path: "\ufeffVendor_ID,vendor_name\r\n"
        ' V1 ,"A, ""B"" \\"\r\n\r\n  \r\nV2\r\nV3,"",surplus',
        "b/vendors.csv": "\nvendor_name,VENDOR_ID,a.b c\nN,#4,x\nvendor_name,VENDOR_ID,a.b c\n,,\n",
        "c/vendors.csv": "vendor_id,Vendor_Id,source_file\n,V5,forged\n",
        "only header/vendors.csv": "vendor_id,vendor_name\n",
        "empty/vendors.csv": "",
        "Vendors.csv": "vendor_id\nwrong case\n",
        "vendors.csv.tmp": "vendor_id\nunfinished\n",
    }
    ingest(land(files), warehouse)
    columns = (
        "source_file",
        "vendor_id",
        "vendor_name",
        "`a.b c`",
        "source_file_as_sent",
    )
    assert collect_sorted_tuples(warehouse.read("bronze_vendors"), *columns) == [
        (special_path, " V1 ", 'A, "B" \\', None, None),
        (special_path, "V2", None, None, None),
        (special_path, "V3", None, None, None),
        ("b/vendors.csv", None, None, None, None),
        ("b/vendors.csv", "#4", "N", "x", None),
        ("b/vendors.csv", "VENDOR_ID", "vendor_name", "a.b c", None),
        ("c/vendors.csv", "V5", None, None, "forged"),
    ]


def test_ingests_special_paths_and_malformed_csv_lines(warehouse, land):
    paths = [
        "R/_late/orders_1.csv",
        "R/.x/a/b/orders_1.csv",
        "R/orders_10:30.csv",
        "orders_1.csv",
    ]
    lines = [
        '"a\rb",c',
        "\t",
        "d,e" + ",surplus" * 21_000,
        '"f",g' + ',""' * 21_000,
        ',"open',
    ]
    ingest(land(dict.fromkeys(paths, "\n".join(["one,two", *lines]))), warehouse)
    expected_rows = [
        (None, '"open'),
        ("\t", None),
        ("a\rb", "c"),
        ("d", "e"),
        ("f", "g"),
    ]
    actual_rows = collect_sorted_tuples(
        warehouse.read("bronze_orders"), "source_file", "one", "two"
    )
    assert actual_rows == [
        (path, *row) for path in sorted(paths) for row in expected_rows
    ]


def test_large_csv_file_is_split_across_tasks(warehouse, land, monkeypatch):
    vendor_ids = [f"Ä{i}" for i in range(5000)] + ["long" * 3000]
    monkeypatch.setattr(landing, "CSV_BYTES_PER_PART", 4096)
    ingest(land({"vendors.csv": "\r\n".join(["vendor_id", *vendor_ids])}), warehouse)
    vendors_df = warehouse.read("bronze_vendors")
    assert len(vendors_df.inputFiles()) > 4
    assert collect_sorted_tuples(vendors_df, "vendor_id") == sorted(
        (vendor_id,) for vendor_id in vendor_ids
    )


def test_rare_fields_over_column_limit_are_preserved_as_json(
    warehouse, land, monkeypatch
):
    monkeypatch.setattr(landing, "MAX_COLUMNS", 1)
    files = {
        "orders_1.csv": "id,rare\n1,é\n2,",
        "orders_2.csv": "id\n",
        "products.json": json.dumps([{"id": 1, "rare": "é"}, {"id": 2}]),
    }
    ingest(land(files), warehouse)
    for table in ("bronze_orders", "bronze_products"):
        actual_rows = collect_sorted_tuples(
            warehouse.read(table), "id", landing.OTHER_FIELDS
        )
        assert actual_rows == [("1", '{"rare":"é"}'), ("2", None)]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"A": 12.50, "b": -1E3}', [{"a": "12.50", "b": "-1E3"}]),
        ('\ufeff{"c": "", "d": null}', [{"c": "", "d": None}]),
        (
            '[{"a": true}, {"a": {"x": [1.0, "é"]}}]',
            [{"a": "true"}, {"a": '{"x":[1.0,"é"]}'}],
        ),
        ('{"ID": null, "id": "\\ud83d\\ude00 \\ud83d"}', [{"id": "😀 ?"}]),
        ("[]", []),
        (" \n", []),
        ('[{"a": "1"}, {"a": "cut o', [{}]),
        ('{"a": "1"} trailing', [{}]),
        ('[{"a": NaN}]', [{}]),
        ('[{"a": "1"}, 12.5e3, {}, null, [{"b": "2"}]]', [{"a": "1"}, {}]),
        ('[{"a": "1"},]', [{}]),
        ('[{"a": "1"}', [{}]),
        ("12", [{}]),
        pytest.param("[" * 100_000, [{}], id="too deep"),
    ],
)
@pytest.mark.parametrize("window", [1, 1_000])
def test_parses_json_records(text, expected, window, monkeypatch):
    monkeypatch.setattr(json_records, "_READ_CHARACTERS", window)
    records = list(json_records.read_records(io.StringIO(text.removeprefix("\ufeff"))))
    assert ([{}] if None in records else records) == expected


def test_malformed_json_yields_one_empty_row_without_failing(warehouse, land):
    ingest(land({"returns_1.json": '[{"amount": 5}, {"amount": 1'}), warehouse)
    file_stats_df = quality.source_file_stats(
        "returns", warehouse.read("bronze_returns")
    )
    assert collect_sorted_tuples(file_stats_df) == [("returns_1.json", "returns", 1, 0)]

    files = {"returns_2.json": '\ufeff[\n{"Amount": 1.10},\n{"amount": ""}]'}
    ingest(land(files | {"returns_3.json": "[]"}), warehouse)
    assert collect_sorted_tuples(
        warehouse.read("bronze_returns"), "source_file", "amount"
    ) == [
        ("returns_1.json", None),
        ("returns_2.json", ""),
        ("returns_2.json", "1.10"),
    ]


def test_incremental_runs_ingest_only_new_files_regardless_of_mtime(warehouse, land):
    landing_dir = land(
        {"1/orders_1.csv": "order_id\nO1\n", "vendors.csv": "vendor_id\nV1\n"}
    )
    ingest(landing_dir, warehouse, [FEEDS["orders"]])
    first_run_rows = collect_sorted_tuples(
        warehouse.read("bronze_orders"), "order_id", "ingested_at"
    )

    land({"2/orders_1.csv": "channel,ORDER_ID\nweb,O1\n"})
    os.utime(Path(landing_dir) / "2/orders_1.csv", (1e9, 1e9))
    ingest(landing_dir, warehouse)
    ingest(landing_dir, warehouse)

    orders_df = warehouse.read("bronze_orders")
    assert collect_sorted_tuples(orders_df, "order_id", "channel") == [
        ("O1", None),
        ("O1", "web"),
    ]
    assert (
        collect_sorted_tuples(
            orders_df.filter("channel IS NULL"), "order_id", "ingested_at"
        )
        == first_run_rows
    )
    assert warehouse.read("bronze_vendors").count() == 1


@pytest.mark.parametrize("stopped_batch", [0, 1])
def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    warehouse, land, stopped_batch
):
    filenames = ("vendors.csv", "orders_1.csv")
    landing_dir = land(
        {
            f"{delivery}/{name}": "id\n1\n2\n"
            for delivery in range(3)
            for name in filenames
        }
    )

    def inject_failure(feed, batch_id):
        if batch_id == stopped_batch:
            raise RuntimeError("stop")

    with pytest.raises(StreamingQueryException):
        ingest(landing_dir, warehouse, files_per_batch=2, after_write=inject_failure)
    ingest(landing_dir, warehouse, files_per_batch=4)
    sizes_df = quality.bronze_sizes(BronzeTables(warehouse))
    assert collect_sorted_tuples(sizes_df.filter("row_count > 0")) == [
        ("orders", 3, 6),
        ("vendors", 3, 6),
    ]
    assert sizes_df.count() == 6


@pytest.fixture
def history(spark, tmp_path):
    """Return a dataset with one complete sale and one line item whose order has not arrived."""
    data_dir = samples.write_dataset(
        tmp_path / "history",
        raw_customers=[samples.make_customer()],
        raw_orders=[samples.order("O1")],
        raw_transactions=[samples.line("O1", "10"), samples.line("O2", "5")],
    )
    return Dataset(spark, data_dir)


LATE_FILES = {
    "orders_2.csv": ORDER_HEADER
    + "O2,C1,VEN01,std,3/9/2024 1:00\nO3,C1,VEN01,std,4/1/2024 1:00\n",
    "transactions_2.csv": "Order_ID,Product_ID,Sales,Quantity,payment_type,Gift,Unused\n"
    "O3,P1,$2,0,card,yes,\n",
}


def test_refresh_joins_existing_lines_to_late_orders_and_is_rerunnable(
    warehouse, land, history
):
    def refresh_and_get_revenue(**options):
        refresh(landing_dir, warehouse, history, **options)
        return collect_sorted_tuples(
            warehouse.read("agg_monthly_revenue_by_region"), "year_month", "total_sales"
        )

    landing_dir = land({})
    assert refresh_and_get_revenue() == [("2024-03", 10.0)]
    land(LATE_FILES)
    assert refresh_and_get_revenue() == [("2024-03", 15.0), ("2024-04", 2.0)]
    assert refresh_and_get_revenue(strict_quantity=True) == [("2024-03", 15.0)]
    assert collect_sorted_tuples(
        warehouse.read("quarantine_transactions"), "failure_reasons"
    ) == [("non_positive_quantity_or_null",)]


def test_refresh_interrupted_during_gold_writes_recovers_on_rerun(
    warehouse, land, history, run_with_stop
):
    landing_dir = land(LATE_FILES)
    run_with_stop(lambda: refresh(landing_dir, warehouse, history), after_write=18)
    revenue_df = warehouse.read("agg_monthly_revenue_by_region")
    assert collect_sorted_tuples(revenue_df, "year_month", "total_sales") == [
        ("2024-03", 15.0),
        ("2024-04", 2.0),
    ]


def test_partially_committed_batch_is_rewritten(warehouse, land):
    landing_dir = land({"vendors.csv": "vendor_id\nV1\nV2\n"})

    def simulate_partial_commit(feed, batch_id):
        Path(
            warehouse.folder(feed.bronze_table), f"batch={batch_id}", "_SUCCESS"
        ).unlink()
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        ingest(landing_dir, warehouse, after_write=simulate_partial_commit)
    assert not warehouse.exists("bronze_vendors")
    ingest(landing_dir, warehouse)
    assert collect_sorted_tuples(warehouse.read("bronze_vendors"), "vendor_id") == [
        ("V1",),
        ("V2",),
    ]


def test_late_files_restate_existing_months_and_add_new_months(
    warehouse, land, history
):
    assert collect_sorted_tuples(
        deliveries.restate_sales(land(LATE_FILES), history, warehouse)
    ) == [
        ("2024-03", 1, 1, 2, 10.0, 15.0, True),
        ("2024-04", 1, 0, 1, 0.0, 2.0, False),
    ]


def test_bronze_schema_evolution_preserves_rows_and_reports_new_columns(
    warehouse, land, history
):
    drift_df = deliveries.evolve_bronze_schema(land(LATE_FILES), history, warehouse)
    assert collect_sorted_tuples(
        drift_df.filter("column_name IN ('sales', 'profit', 'gift', 'unused')")
    ) == [
        ("transactions", "gift", True, 0, 1, 1),
        ("transactions", "profit", False, 0, 0, 0),
        ("transactions", "sales", False, 2, 1, 1),
    ]
    evolved_df = BronzeTables(warehouse, history).read("bronze_transactions")
    assert collect_sorted_tuples(evolved_df, "order_id", "gift") == [
        ("O1", None),
        ("O2", None),
        ("O3", "yes"),
    ]
