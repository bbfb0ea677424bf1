SELECT region_name, product_id, sum(sales_amount)::DOUBLE AS region_product_sales,
       sum(quantity)::DOUBLE AS region_product_qty,
       count(DISTINCT (year_month, order_id)) AS region_product_orders,
       percent_rank() OVER (PARTITION BY region_name ORDER BY sum(sales_amount), sum(quantity))
           AS sales_pct_rank_low,
       sales_pct_rank_low <= 0.2 AS slow_moving_flag
FROM decimal_sales
GROUP BY region_name, product_id
