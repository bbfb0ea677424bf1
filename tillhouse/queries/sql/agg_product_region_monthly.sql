SELECT year_month, region_key, product_id, region_name,
       sum(sales_amount)::DOUBLE AS total_sales, sum(quantity)::DOUBLE AS total_quantity,
       sum(profit)::DOUBLE AS total_profit, count(DISTINCT order_id) AS order_count
FROM decimal_sales
GROUP BY ALL
