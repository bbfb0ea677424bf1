SELECT sha256(concat_ws('|', order_id, key_text, return_date::VARCHAR, return_status))
           AS return_key,
       order_id, return_reason, refund_amount, return_date,
       strftime(return_date, '%Y%m%d')::INTEGER AS return_date_key,
       return_status, vendor_id, customer_id, region_key
FROM staged_returns r
JOIN staged_orders o USING (order_id)
JOIN dim_customer USING (customer_id)
JOIN key_texts_by_number ON number = refund_amount
WHERE r.failure_reasons = '' AND o.failure_reasons = ''
