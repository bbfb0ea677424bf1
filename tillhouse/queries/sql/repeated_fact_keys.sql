SELECT fact_name, fact_key, min(order_id) AS order_id, count(*) AS row_count,
       (sum(amount) - max(amount))::DOUBLE AS excess_amount
FROM (
    SELECT 'fact_sales', sales_line_key, order_id, sales_amount FROM decimal_sales
    UNION ALL
    SELECT 'fact_return', return_key, order_id, refund_amount FROM decimal_returns
) AS facts (fact_name, fact_key, order_id, amount)
GROUP BY fact_name, fact_key
HAVING count(*) > 1
