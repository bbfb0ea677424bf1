SELECT year_month, round(sum(sales_amount), 2)::DOUBLE AS total_sales,
       round(coalesce(sum(profit), 0), 2)::DOUBLE AS total_profit,
       count(DISTINCT order_id) AS order_count
FROM decimal_sales
WHERE region_name IS NOT NULL
GROUP BY year_month
