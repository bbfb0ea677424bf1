"""Hand-made cases at the edges of the business rules. All customers and sales are made up."""

import hashlib

import pytest

from tests.samples import (
    make_customer,
    line,
    order,
    make_product,
    make_return,
    make_vendor,
    write_dataset,
)
from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.queries import assistant, dashboard, executive, gold, risk


@pytest.fixture
def run(spark, tmp_path):
    """Runs a query over the given rows, with one customer and order unless others are given."""

    def query_over(query, **rows):
        defaults = {"raw_customers": [make_customer()], "raw_orders": [order()]}
        return query(spark, write_dataset(tmp_path / query.__name__, **defaults | rows))

    return query_over


def test_equal_lines_share_a_key_and_orphans_vanish(run):
    lines = [
        line(sales="$12,500,000"),
        line(sales="1.25e7", profit="0"),
        line("orphan"),
    ]
    key = hashlib.sha256(b"O1|P1|1.25E7|1.0|0.0").hexdigest()
    assert (
        collect_sorted_tuples(
            run(gold.fact_sales, raw_transactions=lines), "sales_line_key"
        )
        == [(key,)] * 2
    )


def test_a_score_of_40_is_flagged_and_35_is_not(run):
    scores = run(
        risk.return_risk_scores,
        raw_customers=[make_customer("C1"), make_customer("C2")],
        raw_orders=[order("O1", "C1"), order("O2", "C2")],
        raw_returns=[make_return("O1")] * 4 + [make_return("O2", "199.995")],
    )
    assert collect_sorted_tuples(
        scores, "customer_id", "anomaly_score", "rules_violated", "is_flagged"
    ) == [
        ("C1", 40, "R0_no_matching_order;R1_high_return_count", True),
        ("C2", 35, "R0_no_matching_order;R3_high_avg_refund", False),
    ]


def test_a_customer_registered_in_three_regions_returns_across_regions(run):
    scores = run(
        risk.return_risk_scores,
        raw_customers=[make_customer(region=region) for region in ("E", "W", None)],
        raw_transactions=[line()],
        raw_returns=[make_return()],
    )
    expected = [("R5_cross_region_returns", 3.0)] * 3
    assert (
        collect_sorted_tuples(scores, "rules_violated", "top_reason_share") == expected
    )


def test_a_refund_ratio_of_exactly_a_fifth_is_high_risk(run):
    ranking = run(
        executive.vendor_refund_ranking,
        raw_orders=[
            order(f"O{number}", vendor_id=f"VEN0{number}") for number in range(1, 5)
        ],
        raw_transactions=[
            line("O1", "0.1"),
            line("O1", "0.2"),
            line("O2", "0"),
            line("O3"),
        ],
        raw_returns=[make_return("O1", "0.06"), make_return("O2"), make_return("O4")],
    )
    assert collect_sorted_tuples(
        ranking, "refund_rank", "vendor_id", "refund_to_sales_pct", "is_high_risk"
    ) == [
        (1, "VEN01", 20.0, True),
        (2, "VEN03", 0.0, False),
        (3, "VEN02", None, False),
    ]


def test_products_with_equal_decimal_sales_share_a_rank(run):
    sales = {"A": ["0.1", "0.2"], "B": ["0.3", "0"], "C": ["0.05"]}
    sales |= {"D": ["4"], "E": ["5"], "F": ["6"]}
    lines = [
        line(sales=amount, product_id=name) for name in sales for amount in sales[name]
    ]
    slow = run(executive.slow_moving_products, raw_transactions=lines).filter(
        "slow_moving_flag"
    )
    assert collect_sorted_tuples(slow, "product_id", "sales_pct_rank_low") == [
        ("A", 0.2),
        ("B", 0.2),
        ("C", 0.0),
    ]


def test_sales_without_a_named_region_reach_executives_but_not_the_dashboard(run):
    rows = {"raw_customers": [make_customer(region=None)], "raw_transactions": [line()]}
    [payload] = collect_dicts(run(executive.revenue_kpi_payload, **rows))
    assert payload["lowest_profit_margin_region"] == {
        "region_name": None,
        "profit_margin_pct": 0.0,
    }
    assert collect_sorted_tuples(run(executive.slow_stock_by_region, **rows)) == [
        (None, 1, 10.0, 1.0, 1)
    ]
    assert run(dashboard.dashboard_revenue_by_region, **rows).count() == 0


def test_documents_show_missing_figures_as_unknown(run):
    products = run(
        assistant.product_documents,
        raw_products=[
            make_product("P1", category="Kitchen"),
            make_product("P2", "Lamp"),
        ],
        raw_transactions=[line(sales="12.345")],
    )
    [(_, sold), (unsold_id, unsold)] = collect_sorted_tuples(products, "doc_id", "text")
    assert sold == (
        "Kettle (product P1) in region East, category Kitchen, had sales of 12.35, "
        "a quantity of 1.00, a profit of unknown and 1 orders in month 2024-03."
    )
    assert unsold_id == "product::P2::unknown::unknown" and "sales of unknown" in unsold
    [(text,)] = collect_sorted_tuples(
        run(assistant.vendor_documents, raw_vendors=[make_vendor()]), "text"
    )
    assert text.startswith("Alder Works (vendor VEN01) had gross sales of unknown")
