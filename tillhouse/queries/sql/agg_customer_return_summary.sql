SELECT customer_id, region_key, region_name, count(*) AS return_count,
       sum(refund_amount)::DOUBLE AS total_refund_amount,
       avg(refund_amount)::DOUBLE AS avg_refund_amount
FROM decimal_returns
GROUP BY ALL
