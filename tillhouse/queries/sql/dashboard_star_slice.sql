SELECT frame_name, region_name, count(*) AS row_count, sum(amount)::DOUBLE AS amount
FROM (
    SELECT 'sales', region_name, sales_amount FROM decimal_sales
    WHERE customer_segment IN ('Consumer', 'Corporate')
    UNION ALL
    SELECT 'returns', region_name, refund_amount FROM decimal_returns
    UNION ALL
    SELECT 'customers', region_name, NULL FROM dim_customer
    WHERE customer_segment IN ('Consumer', 'Corporate')
    UNION ALL
    SELECT 'return_summary', region_name, total_refund_amount FROM agg_customer_return_summary
) AS frames (frame_name, region_name, amount)
WHERE region_name IN ('East', 'West', 'Central')
GROUP BY frame_name, region_name
