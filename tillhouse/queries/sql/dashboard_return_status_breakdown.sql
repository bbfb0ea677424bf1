SELECT return_status, round(sum(refund_amount), 2)::DOUBLE AS total_refund_amount,
       count(*) AS return_count, count(DISTINCT order_id) AS order_count,
       row_number() OVER (ORDER BY sum(refund_amount) DESC, return_status)::INTEGER AS refund_rank
FROM decimal_returns
WHERE region_name IS NOT NULL AND return_status IS NOT NULL
GROUP BY return_status
