"""Registry of the eleven gold tables, and lazy access to them without materialization."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame

from tillhouse.plans import kpis, silver, star
from tillhouse.plans.silver import Entity
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Tables, Warehouse

# Orders joined to customers: an intermediate result shared by both fact tables, not a gold table.
ORDER_CONTEXT = "customer_orders"

# Table name -> (plan builder, *input table names).
STAR_TABLES = {
    "fact_sales": (star.fact_sales, "silver_transactions", ORDER_CONTEXT),
    "fact_return": (star.fact_return, "silver_returns", ORDER_CONTEXT),
    "dim_region": (star.dim_region, "silver_customers"),
    "dim_date": (star.dim_date, "silver_orders", "silver_returns"),
    "dim_customer": (star.dim_customer, "silver_customers"),
    "dim_product": (star.dim_product, "silver_products"),
    "dim_vendor": (star.dim_vendor, "silver_vendors"),
}
KPI_TABLES = {
    "agg_monthly_revenue_by_region": (
        kpis.monthly_revenue_by_region,
        "fact_sales",
        "dim_region",
    ),
    "agg_product_region_monthly": (
        kpis.product_region_monthly,
        "fact_sales",
        "dim_region",
    ),
    "agg_customer_return_summary": (
        kpis.customer_return_summary,
        "fact_return",
        "dim_region",
    ),
    "agg_vendor_return_rate": (
        kpis.vendor_return_rate,
        "fact_sales",
        "fact_return",
        "dim_vendor",
    ),
}
GOLD_TABLES = {**STAR_TABLES, **KPI_TABLES}

# Without materialized facts, tables with no product detail are cheaper to build from order totals.
_LIVE_TABLES = {
    **GOLD_TABLES,
    ORDER_CONTEXT: (star.customer_orders, "silver_orders", "silver_customers"),
    "order_sales": (star.order_sales, "silver_transactions", ORDER_CONTEXT),
    "agg_monthly_revenue_by_region": (
        kpis.monthly_revenue_by_region,
        "order_sales",
        "dim_region",
    ),
    "agg_vendor_return_rate": (
        kpis.vendor_return_rate,
        "order_sales",
        "fact_return",
        "dim_vendor",
    ),
    # Same rows as agg_product_region_monthly, partitioned by product for the catalogue join.
    "monthly_by_product": (
        kpis.monthly_by_product,
        "fact_sales",
        "dim_region",
        "bronze_transactions",
    ),
}


class LiveTables:
    """Silver, quarantine and gold tables, and ``order_sales``, as lazy plans over bronze.

    Each query is a single Spark plan from bronze to result, so only the columns it needs
    are read, parsed and shuffled. Prefer a refreshed warehouse when running many queries.
    """

    def __init__(self, bronze: Tables, entities: Sequence[Entity] = silver.ENTITIES):
        self.spark = bronze.spark
        self._bronze = bronze
        self._accepted = {entity.silver_table: entity for entity in entities}
        self._rejected = {entity.quarantine_table: entity for entity in entities}
        self._plans: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def exists(self, name: str) -> bool:
        if name in _LIVE_TABLES:
            return all(map(self.exists, _LIVE_TABLES[name][1:]))
        entity = self._accepted.get(name) or self._rejected.get(name)
        return self._bronze.exists(entity.bronze_table if entity else name)

    def read(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._plans:
                self._plans[name] = self._plan(name)
            return self._plans[name]

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read several tables, listing and inspecting their input files concurrently."""
        return list(run_concurrently(self.spark, self.read, names).values())

    def staged(self, entity: Entity) -> DataFrame:
        """Return an entity's cleaned and validated rows, before the silver/quarantine split."""
        return silver.stage(entity, self.read(entity.bronze_table))

    def substitute(self, **tables: DataFrame) -> "LiveTables":
        """Override tables with the given DataFrames, for plans that only need those rows."""
        self._plans.update(tables)
        return self

    def pin(self, **tables: DataFrame) -> "LiveTables":
        """Like ``substitute``, but eagerly materialize the DataFrames for reuse across plans."""
        scratch = Warehouse.scratch(self.spark)
        stored = run_concurrently(
            self.spark, lambda name: scratch.replace(name, tables[name]), tables
        )
        return self.substitute(**stored)

    def _plan(self, name: str) -> DataFrame:
        if name in _LIVE_TABLES:
            build_plan, *inputs = _LIVE_TABLES[name]
            return build_plan(*self.read_all(*inputs))
        if entity := self._accepted.get(name):
            return silver.filter_accepted(entity, self.staged(entity))
        if entity := self._rejected.get(name):
            return silver.filter_rejected(entity, self.staged(entity))
        return self._bronze.read(name)
