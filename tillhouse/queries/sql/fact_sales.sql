SELECT sha256(concat_ws('|', order_id, product_id, s.key_text, q.key_text, p.key_text))
           AS sales_line_key,
       order_id, order_purchase_date::DATE AS order_date,
       strftime(order_purchase_date, '%Y%m%d')::INTEGER AS date_key,
       strftime(order_purchase_date, '%Y-%m') AS year_month,
       customer_id, customer_segment, product_id, vendor_id, region_key,
       sales_amount, quantity, profit, profit_missing_flag, discount AS discount_rate,
       coalesce(sales_amount * discount, 0) AS discount_amount
FROM staged_transactions t
JOIN staged_orders o USING (order_id)
JOIN dim_customer USING (customer_id)
JOIN key_texts_by_number s ON s.number = sales_amount
JOIN key_texts_by_number q ON q.number = quantity
JOIN key_texts_by_number p ON p.number = coalesce(profit, 0)
WHERE t.failure_reasons = '' AND o.failure_reasons = ''
