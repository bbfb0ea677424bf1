"""Schema evolution and sales restatement for files landed on top of an existing bronze history."""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import union_by_name
from tillhouse.plans import quality, reconciliation
from tillhouse.plans.gold import LiveTables
from tillhouse.sources.bronze import BronzeTables, import_history
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.warehouse import Tables, Warehouse
from tillhouse.streaming.ingest import ingest


def evolve_bronze_schema(
    landing_root: str, history: Tables, warehouse: Warehouse
) -> DataFrame:
    """Load historical and newly landed records into bronze with a merged schema.

    Returns a schema drift report showing, per feed and column, whether the column is new and
    how complete it is in the historical and landed records.
    """
    import_history(history, warehouse)
    ingest(landing_root, warehouse)
    landed_tables = BronzeTables(warehouse, landed_only=True)
    return union_by_name(
        quality.schema_drift(
            feed.name,
            history.read(feed.bronze_table),
            landed_tables.read(feed.bronze_table),
        )
        for feed in FEEDS.values()
    )


def restate_sales(
    landing_root: str, history: Tables, warehouse: Warehouse
) -> DataFrame:
    """Ingest the sales source feeds and return the monthly metrics that changed."""
    ingest(
        landing_root,
        warehouse,
        [FEEDS["transactions"], FEEDS["orders"], FEEDS["customers"]],
    )
    landed_tables = BronzeTables(warehouse, landed_only=True)
    return reconciliation.restatement(LiveTables(history), LiveTables(landed_tables))
