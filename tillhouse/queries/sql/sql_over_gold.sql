SELECT year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter, customer_segment,
       sum(sales_amount)::DOUBLE AS total_sales, sum(profit)::DOUBLE AS total_profit,
       count(DISTINCT order_id) AS order_count,
       100 * sum(profit)::DOUBLE / nullif(sum(sales_amount)::DOUBLE, 0) AS profit_margin_pct
FROM decimal_sales
GROUP BY ALL
