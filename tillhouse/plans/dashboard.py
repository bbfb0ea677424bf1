"""Headline KPIs and panels for the dashboard, filtered by region and segment."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse.functions import codes, exact
from tillhouse.operators import ranking
from tillhouse.operators.frames import (
    create_local_dataframe,
    cross_join_single_rows,
    union_by_name,
)
from tillhouse.plans.star import with_region_name
from tillhouse.sources.warehouse import Tables

REGIONS = tuple(sorted(codes.REGION_ALIASES))
SEGMENTS = tuple(sorted(codes.SEGMENT_ALIASES))

PANEL_ROWS = 10
HIGH_RISK_RETURNS = 5


@dataclass(frozen=True)
class Selection:
    """The selected regions and segments. Selecting no values or all values disables a filter."""

    regions: Sequence[str] = ()
    segments: Sequence[str] = ()

    @property
    def filters_regions(self) -> bool:
        return 0 < len(set(self.regions)) < len(REGIONS)

    @property
    def filters_segments(self) -> bool:
        return 0 < len(set(self.segments)) < len(SEGMENTS)

    def admits(self, region: str | None, segment: str | None) -> bool:
        """Return whether the given region and segment match the filter."""
        return (not self.filters_regions or region in self.regions) and (
            not self.filters_segments or segment in self.segments
        )


NO_FILTER = Selection()


class StarSlice:
    """A filtered view of the gold tables. The segment filter does not apply to returns.

    No panel needs product-level data, so ``sales_table`` may also be an order-level aggregate.
    """

    def __init__(
        self,
        gold: Tables,
        selection: Selection = NO_FILTER,
        sales_table: str = "fact_sales",
    ):
        self._gold = gold
        self._selection = selection
        self._sales_table = sales_table

    @cached_property
    def sales(self) -> DataFrame:
        return self._in_segments(self._fact(self._sales_table))

    @cached_property
    def returns(self) -> DataFrame:
        return self._fact("fact_return")

    @cached_property
    def customers(self) -> DataFrame:
        return self._in_segments(self._in_regions(self._gold.read("dim_customer")))

    @cached_property
    def return_summary(self) -> DataFrame:
        return self._in_regions(self._gold.read("agg_customer_return_summary"))

    @cached_property
    def vendors(self) -> DataFrame:
        return self._gold.read("dim_vendor")

    def _fact(self, table_name: str) -> DataFrame:
        """Read a fact table with region names, also filtering on keys for predicate pushdown."""
        fact_df = self._gold.read(table_name)
        if self._selection.filters_regions:
            regions = self._selection.regions
            region_keys = {
                codes.REGION_KEYS.get(region, codes.OTHER_REGION_KEY)
                for region in regions
            }
            fact_df = fact_df.filter(col("region_key").isin(sorted(region_keys)))
        return with_region_name(
            fact_df, self._in_regions(self._gold.read("dim_region")), "inner"
        )

    def _in_regions(self, df: DataFrame) -> DataFrame:
        if not self._selection.filters_regions:
            return df
        return df.filter(col("region_name").isin(*self._selection.regions))

    def _in_segments(self, df: DataFrame) -> DataFrame:
        if not self._selection.filters_segments:
            return df
        return df.filter(col("customer_segment").isin(*self._selection.segments))


def slice_sizes(star: StarSlice) -> DataFrame:
    """Return the row count and total amount per region for each filtered DataFrame."""
    datasets = {
        "sales": (star.sales, "sales_amount"),
        "returns": (star.returns, "refund_amount"),
        "customers": (star.customers, "double(NULL)"),
        "return_summary": (star.return_summary, "total_refund_amount"),
    }
    return union_by_name(
        df.groupBy(lit(name).alias("frame_name"), "region_name").agg(
            count("*").alias("row_count"), exact.total(amount_expr).alias("amount")
        )
        for name, (df, amount_expr) in datasets.items()
    )


def revenue_by_region(star: StarSlice) -> DataFrame:
    """Return revenue and profit per region, ranked by descending revenue."""
    return (
        star.sales.groupBy("region_name")
        .agg(*_sales_and_profit())
        .select(
            "region_name",
            exact.round_for_display("sales").alias("revenue"),
            exact.round_for_display("profit").alias("profit"),
            ranking.place([desc("sales"), "region_name"]).alias("revenue_rank"),
        )
    )


def segment_mix(star: StarSlice) -> DataFrame:
    """Count customer registrations per segment."""
    return star.customers.groupBy("customer_segment").agg(count("*").alias("cnt"))


def monthly_trend(star: StarSlice) -> DataFrame:
    """Return monthly sales, profit and distinct order counts, sorted by month."""
    monthly_totals = star.sales.groupBy("year_month").agg(
        exact.round_for_display(exact.total("sales_amount")).alias("total_sales"),
        exact.round_for_display(exact.total("profit")).alias("total_profit"),
        count_distinct("order_id").alias("order_count"),
    )
    return monthly_totals.orderBy("year_month")


def top_return_reasons(star: StarSlice) -> DataFrame:
    """Rank the most frequent return reasons, without normalizing the reason text."""
    reason_totals = star.returns.groupBy("return_reason").agg(
        count("*").alias("return_count"),
        exact.round_for_display(exact.total("refund_amount")).alias(
            "total_refund_amount"
        ),
    )
    order = [desc("return_count"), "return_reason"]
    return ranking.top_n(reason_totals, order, PANEL_ROWS, "reason_rank")


def return_status_breakdown(star: StarSlice) -> DataFrame:
    """Aggregate refunds, return counts and distinct order counts by non-null return status."""
    return (
        star.returns.filter("return_status IS NOT NULL")
        .groupBy("return_status")
        .agg(
            exact.total("refund_amount").alias("refunds"),
            count("*").alias("return_count"),
            count_distinct("order_id").alias("order_count"),
        )
        .select(
            "return_status",
            exact.round_for_display("refunds").alias("total_refund_amount"),
            "return_count",
            "order_count",
            ranking.place([desc("refunds"), "return_status"]).alias("refund_rank"),
        )
    )


def top_returners(star: StarSlice) -> DataFrame:
    """Rank the customer-region pairs with the most returns."""
    order = [desc("return_count"), "customer_id", "region_key"]
    return ranking.top_n(
        star.return_summary, order, PANEL_ROWS, "returner_rank"
    ).select(
        "returner_rank",
        "customer_id",
        "region_name",
        "return_count",
        exact.round_for_display("total_refund_amount").alias("total_refund_amount"),
        exact.round_for_display("avg_refund_amount").alias("avg_refund_amount"),
    )


def vendor_performance(star: StarSlice) -> DataFrame:
    """Return sales and profit margin for the top-selling vendor names in the vendor dimension."""
    vendor_totals = (
        star.sales.groupBy("vendor_id")
        .agg(*_sales_and_profit())
        .join(star.vendors, "vendor_id")
        .groupBy("vendor_name")
        .agg(exact.total("sales").alias("sales"), exact.total("profit").alias("profit"))
        .withColumn("vendor_gross_sales", exact.round_for_display("sales"))
    )
    return ranking.top_n(
        vendor_totals, [desc("sales"), "vendor_name"], PANEL_ROWS, "sales_rank"
    ).select(
        "vendor_name",
        "vendor_gross_sales",
        _profit_margin_pct("profit", "vendor_gross_sales"),
        "sales_rank",
    )


PANELS = {
    "revenue_by_region": revenue_by_region,
    "segment_mix": segment_mix,
    "monthly_trend": monthly_trend,
    "top_return_reasons": top_return_reasons,
    "return_status_breakdown": return_status_breakdown,
    "top_returners": top_returners,
    "vendor_performance": vendor_performance,
}


def headline(star: StarSlice) -> DataFrame:
    """Return a single row of headline KPIs, with zeros and ``N/A`` when no rows match."""
    sales_kpis = star.sales.agg(
        *_sales_and_profit(),
        exact.total_or_zero("quantity").alias("quantity"),
        count_distinct("order_id").alias("orders"),
    ).select(*_sales_headline())

    def get_first_region(sort_key: Column) -> Column:
        first_region = min_by("region_name", struct(sort_key, "region_name"))
        return when(exact.total("revenue") > 0, first_region).otherwise("N/A")

    region_kpis = revenue_by_region(star).agg(
        get_first_region(-col("revenue")).alias("top_region"),
        get_first_region(col("revenue")).alias("weak_region"),
    )
    high_risk_kpi = star.return_summary.agg(
        count_if(col("return_count") >= HIGH_RISK_RETURNS).alias("high_risk_customers")
    )
    pending_returns_kpi = star.returns.filter("return_status = 'Pending'").agg(
        count("*").alias("pending_returns")
    )
    return cross_join_single_rows(
        sales_kpis, region_kpis, high_risk_kpi, pending_returns_kpi
    )


def headlines_for_all_selections(star: StarSlice) -> DataFrame:
    """Compute the headline sales KPIs for all 217 filter combinations in a single pass.

    Each of the 24 (region, segment) cells is assigned a bit, so a selection is a bitmask of cells.
    Amounts are additive across cells but distinct order counts are not, so orders are counted by
    the set of cells they appear in. Only this small aggregate is then matched against every mask.
    """
    cells = list(product((*REGIONS, None), (*SEGMENTS, None)))
    selections = [
        Selection(*subsets)
        for subsets in product(_subsets(REGIONS), _subsets(SEGMENTS))
    ]
    masks = [
        sum(1 << bit for bit, cell in enumerate(cells) if selection.admits(*cell))
        for selection in selections
    ]
    selections_df = create_local_dataframe(
        star.sales.sparkSession,
        [
            (",".join(selection.regions), ",".join(selection.segments), mask)
            for selection, mask in zip(selections, masks, strict=True)
        ],
        "regions string, segments string, mask int",
    )

    def encode_as_index(col_name: str, values: Sequence[str]) -> Column:
        value_index = codes.lookup(
            col(col_name), {value: index for index, value in enumerate(values)}
        )
        return coalesce(value_index, lit(len(values)))

    bit = encode_as_index("region_name", REGIONS) * (
        len(SEGMENTS) + 1
    ) + encode_as_index("customer_segment", SEGMENTS)
    sum_exprs = [
        exact.total_or_zero(name).alias(name)
        for name in ("sales", "profit", "quantity")
    ]
    order_and_cell_totals = (
        star.sales.groupBy("order_id", bit.alias("bit"))
        .agg(*_sales_and_profit(), exact.total("quantity").alias("quantity"))
        .groupingSets([["order_id"], ["bit"]], "order_id", "bit")
        .agg(expr("bit_or(shiftleft(1, bit)) AS cells"), *sum_exprs)
    )
    cell_set_totals = order_and_cell_totals.groupBy("cells").agg(
        *[
            exact.total(name, where="order_id IS NULL").alias(name)
            for name in ("sales", "profit", "quantity")
        ],
        count("order_id").alias("orders"),
    )
    mask_totals = (
        cell_set_totals.withColumn("mask", explode(expr(f"array{tuple(masks)}")))
        .filter("cells & mask != 0")
        .groupBy("mask")
        .agg(*sum_exprs, F.sum("orders").alias("orders"))
    )
    return (
        selections_df.join(mask_totals, "mask", "left")
        .fillna(0)
        .select("regions", "segments", *_sales_headline())
    )


def _subsets(values: Sequence[str]) -> Iterator[tuple[str, ...]]:
    for size in range(1, len(values) + 1):
        yield from combinations(values, size)


def _sales_and_profit() -> list[Column]:
    return [
        exact.total_or_zero("sales_amount").alias("sales"),
        exact.total_or_zero("profit").alias("profit"),
    ]


def _profit_margin_pct(profit_col: str, sales_col: str) -> Column:
    return exact.round_for_display(exact.safe_percent(profit_col, sales_col), 1).alias(
        "profit_margin_pct"
    )


def _sales_headline() -> list[Column]:
    return [
        col("sales").alias("total_revenue"),
        col("profit").alias("total_profit"),
        col("orders").alias("total_orders"),
        col("quantity").try_cast("bigint").alias("total_quantity"),
        _profit_margin_pct("profit", "sales"),
    ]
