WITH shown AS (
    SELECT region_name, region_orders, is_top_sales, is_lowest_margin, region_sales AS exact_sales,
           coalesce(round(r.region_sales::DECIMAL(38, 8), 2), 0)::DOUBLE AS region_sales,
           coalesce(round(r.region_profit::DECIMAL(38, 8), 2), 0)::DOUBLE AS region_profit,
           coalesce(round(r.profit_margin_pct::DECIMAL(38, 8), 2), 0)::DOUBLE AS profit_margin_pct
    FROM region_performance r
)
SELECT coalesce(round(sum(sales_amount), 2), 0)::DOUBLE AS company_total_sales,
       coalesce(round(sum(profit), 2), 0)::DOUBLE AS company_total_profit,
       count(DISTINCT (year_month, region_key, order_id)) AS company_total_orders,
       coalesce(round(sum(quantity), 2), 0)::DOUBLE AS company_total_quantity,
       (SELECT struct_pack(region_name, region_sales, region_profit) FROM shown WHERE is_top_sales)
           AS top_region_by_sales,
       (SELECT struct_pack(region_name, profit_margin_pct) FROM shown WHERE is_lowest_margin)
           AS lowest_profit_margin_region,
       (SELECT coalesce(list(
                   struct_pack(region_name, region_sales, region_profit, region_orders,
                               profit_margin_pct)
                   ORDER BY exact_sales DESC, region_name NULLS FIRST), [])
        FROM shown) AS region_breakdown
FROM decimal_sales
