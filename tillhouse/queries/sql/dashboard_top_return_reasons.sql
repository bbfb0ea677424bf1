SELECT return_reason, count(*) AS return_count,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund_amount,
       row_number() OVER (ORDER BY count(*) DESC, return_reason)::INTEGER AS reason_rank
FROM decimal_returns
WHERE region_name IS NOT NULL
GROUP BY return_reason
QUALIFY reason_rank <= 10
