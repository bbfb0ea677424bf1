SELECT customer_id, customer_name, customer_email, customer_segment, region_name,
       count(*) AS total_returns,
       round(sum(refund_amount::DECIMAL(24, 6)), 2)::DOUBLE AS total_return_value,
       round(avg(refund_amount::DECIMAL(24, 6))::DECIMAL(38, 10), 2)::DOUBLE AS avg_return_value,
       count(*) FILTER (return_status_norm = 'rejected') AS rejected_returns,
       count(*) FILTER (return_status_norm = 'approved') AS approved_returns,
       rejected_returns / total_returns AS rejected_ratio,
       count(*) FILTER (NOT order_found) AS unmatched_returns,
       unmatched_returns / total_returns AS unmatched_ratio,
       count(DISTINCT region_key) AS distinct_return_regions
FROM return_sales_match
GROUP BY customer_id, customer_name, customer_email, customer_segment, region_name
