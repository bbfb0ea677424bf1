SELECT year_month, region_key, region_name,
       sum(sales_amount)::DOUBLE AS total_sales, sum(profit)::DOUBLE AS total_profit,
       count(DISTINCT order_id) AS order_count, sum(quantity)::DOUBLE AS total_quantity
FROM decimal_sales
GROUP BY ALL
