"""Dashboard refresh job: materialize one small table per panel for any front end to render."""

from pyspark.sql import DataFrame

from tillhouse.plans import dashboard
from tillhouse.plans.dashboard import NO_FILTER, Selection, StarSlice
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Tables, Warehouse


def refresh_dashboard(
    gold: Tables, warehouse: Warehouse, dashboard_filter: Selection = NO_FILTER
) -> dict[str, DataFrame]:
    """Overwrite the ``dashboard_`` headline and panel tables and return them by name."""
    star_slice = StarSlice(gold, dashboard_filter)
    plans = {"headline": dashboard.headline, **dashboard.PANELS}
    return run_concurrently(
        gold.spark,
        lambda name: warehouse.replace(f"dashboard_{name}", plans[name](star_slice)),
        plans,
    )
