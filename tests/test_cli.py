"""End-to-end CLI tests, from landing files to reports. All input files are synthetic."""

import csv
import json

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.support import collect_sorted_tuples
from tillhouse.cli import main
from tillhouse.jobs.product_monthly import read_product_monthly
from tillhouse.sources import parquet
from tillhouse.streaming.returns import read_high_risk_returners
from tillhouse.streaming.revenue import read_monthly_revenue

CUSTOMER_CSV_PREFIX = "customer_id,segment,region\nC1,Consumer,"
LINE_ITEM_HEADER = "order_id,product_id,sales,quantity,payment_type\n"
LANDING_FILES = {
    "orders_1.csv": "order_id,customer_id,vendor_id,ship_mode,order_purchase_date\n"
    "O1,C1,VEN01,std,3/5/2024 1:00\n",
    "transactions_1.csv": LINE_ITEM_HEADER + "O1,P1,$10,1,card\nO1,P1,?,1,card\n",
    "products.json": '{"product_id": "P1", "product_name": "Kettle"}',
}


def test_all_jobs_run_on_empty_warehouse(warehouse, tmp_path, capsys):
    def run_cli(*args):
        main(["--warehouse", warehouse.root, *map(str, args)])
        return capsys.readouterr().out

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, text in LANDING_FILES.items():
        (landing_dir / name).write_text(text)
    questions_path = tmp_path / "questions.parquet"
    question = {"question_id": 1, "question": "How did the kettle do?"}
    pq.write_table(samples.table("analyst_questions", [question]), questions_path)

    history_dir = samples.write_dataset(
        tmp_path / "history", raw_customers=[samples.make_customer()]
    )
    assert "customers" in run_cli("seed", history_dir)
    assert "transactions" in run_cli("ingest", landing_dir)
    assert "agg_vendor_return_rate" in run_cli("refresh", landing_dir)
    assert "unparseable_sales" in run_cli("audit")
    assert "anomaly_score" in run_cli("investigate")
    assert "slow_moving_inventory" in run_cli("insights")
    assert "Kettle" in run_cli("ask", questions_path)
    assert "answered" in run_cli("ask", questions_path, "--by-sql")
    assert "East" in run_cli("dashboard", "--regions", "East", "West")
    assert "backtest" in run_cli("forecast")

    statement = "SELECT order_id, sales_amount FROM fact_sales"
    stdout = run_cli("sql", statement, "--export", tmp_path / "export")
    [export_path] = (tmp_path / "export").rglob("*.csv")
    assert str(export_path.parent) in stdout
    rows = list(csv.reader(export_path.read_text().splitlines()))
    assert rows == [["order_id", "sales_amount"], ["O1", "10.0"]]

    run_cli("update", landing_dir)
    (landing_dir / "transactions_2.csv").write_text(
        LINE_ITEM_HEADER + "O1,P1,5,1,card\n"
    )
    assert "reject_rate" in run_cli("update", landing_dir)
    for df in (read_monthly_revenue(warehouse), read_product_monthly(warehouse)):
        assert collect_sorted_tuples(df, "total_sales", "order_count") == [(15.0, 1)]


def test_update_handles_late_arriving_orders_and_customers(
    warehouse, tmp_path, monkeypatch
):
    refunds = [
        {"order_id": "O1", "amount": "2", "return_date": "2024-03-09", "reason": "Torn"}
    ] * 5
    batches = [
        {
            "transactions_1.csv": LANDING_FILES["transactions_1.csv"],
            "returns_1.json": json.dumps(refunds),
        },
        {
            "orders_1.csv": LANDING_FILES["orders_1.csv"],
            "customers_1.csv": CUSTOMER_CSV_PREFIX + "East",
        },
        {
            "customers_2.csv": CUSTOMER_CSV_PREFIX + "West",
            "transactions_2.csv": LINE_ITEM_HEADER + "O1,P,5,1,card",
        },
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for files in batches:
        for name, text in files.items():
            (landing_dir / name).write_text(text)
        main(["--warehouse", warehouse.root, "update", str(landing_dir)])

    revenue = collect_sorted_tuples(
        read_monthly_revenue(warehouse), "region_name", "total_sales", "order_count"
    )
    assert revenue == [("East", 15.0, 1), ("West", 15.0, 1)]
    returners = collect_sorted_tuples(
        read_high_risk_returners(warehouse), "region_key", "total_refund_amount"
    )
    assert returners == [(1, 10.0), (2, 10.0)]

    monkeypatch.setattr(
        parquet, "write", lambda *_: pytest.fail("An idle run stored something.")
    )
    main(["--warehouse", warehouse.root, "update", str(landing_dir)])
