SELECT row_number() OVER (ORDER BY return_count DESC, customer_id, region_key)::INTEGER
           AS returner_rank,
       customer_id, region_name, return_count,
       round(s.total_refund_amount::DECIMAL(24, 6), 2)::DOUBLE AS total_refund_amount,
       round(s.avg_refund_amount::DECIMAL(38, 10), 2)::DOUBLE AS avg_refund_amount
FROM agg_customer_return_summary s
QUALIFY returner_rank <= 10
