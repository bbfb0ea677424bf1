SELECT order_id, customer_id, customer_name, customer_email, customer_segment, region_name,
       r.region_key, refund_amount,
       lower(trim(return_status, ' ')) AS return_status_norm,
       lower(trim(return_reason, ' ')) AS return_reason_norm,
       order_id IN (SELECT order_id FROM fact_sales) AS order_found
FROM fact_return r
JOIN dim_customer USING (customer_id)
