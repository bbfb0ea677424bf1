SELECT customer_segment, count(*) AS cnt FROM dim_customer GROUP BY customer_segment
