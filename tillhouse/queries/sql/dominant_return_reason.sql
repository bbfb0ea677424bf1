SELECT customer_id, lower(trim(return_reason, ' ')) AS top_return_reason,
       count(*) AS top_reason_count,
       (sum(count(*)) OVER (PARTITION BY customer_id))::BIGINT AS return_rows
FROM fact_return
JOIN dim_customer USING (customer_id)
GROUP BY customer_id, top_return_reason
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, top_return_reason) = 1
