-- Every spelling of a time in the orders, with the time that it gives, if any.
SELECT text,
       CASE
           WHEN regexp_matches(text, '\b0000\b') THEN NULL
           WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
               THEN try_strptime(text, '%m/%d/%Y %H:%M')
           WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d?:\d\d')
               THEN try_strptime(text, '%Y-%m-%d %H:%M')
           WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d?:\d\d:\d\d')
               THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
       END AS instant
FROM (
    SELECT DISTINCT unnest([order_purchase_date, order_approved_at, order_delivered_carrier_date,
                            order_delivered_customer_date, order_estimated_delivery_date]) AS text
    FROM raw_orders
)
