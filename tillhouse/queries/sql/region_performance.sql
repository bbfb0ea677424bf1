SELECT *,
       row_number() OVER (ORDER BY region_sales DESC, region_name NULLS FIRST) = 1 AS is_top_sales,
       row_number() OVER (ORDER BY profit_margin_pct NULLS FIRST, region_name NULLS FIRST) = 1
           AS is_lowest_margin
FROM (
    SELECT region_name, sum(sales_amount)::DOUBLE AS region_sales,
           sum(profit)::DOUBLE AS region_profit,
           count(DISTINCT (year_month, order_id)) AS region_orders,
           100 * region_profit / nullif(region_sales, 0) AS profit_margin_pct
    FROM decimal_sales
    GROUP BY region_name
)
