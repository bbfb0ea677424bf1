SELECT * REPLACE (refund_amount::DECIMAL(24, 6) AS refund_amount)
FROM fact_return
LEFT JOIN dim_region USING (region_key)
