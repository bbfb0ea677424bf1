SELECT *,
       concat_ws(';',
           CASE WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'null_order_id' END,
           CASE WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'null_customer_id' END,
           CASE WHEN order_purchase_date IS NULL THEN 'unparseable_order_purchase_date' END,
           CASE WHEN ship_mode IS NULL THEN 'null_ship_mode' END,
           CASE WHEN coalesce(trim(vendor_id, ' '), '') = '' THEN 'null_vendor_id' END,
           CASE WHEN NOT regexp_full_match(trim(vendor_id, ' '), 'VEN[0-9][0-9]')
               THEN 'invalid_vendor_id' END
       ) AS failure_reasons
FROM (
    SELECT order_id, customer_id, vendor_id, m.canonical_value AS ship_mode, order_status,
           bought.instant AS order_purchase_date,
           coalesce(approved.instant, bought.instant) AS order_approved_at,
           picked.instant AS order_delivered_carrier_date,
           delivered.instant AS order_delivered_customer_date,
           estimated.instant AS order_estimated_delivery_date,
           approved.instant IS NULL AS auto_approved_flag,
           picked.instant IS NULL AS carrier_delay_flag,
           delivered.instant IS NULL AS customer_delay_flag,
           if(picked.instant IS NULL, 'Not picked', 'Picked up / in transit')
               AS carrier_fulfillment_status,
           if(delivered.instant IS NULL, 'Not delivered', 'Delivered') AS customer_delivery_status,
           source_file,
           ingested_at
    FROM raw_orders o
    LEFT JOIN code_mapping_report m ON m.field_name = 'ship_mode' AND m.raw_value = o.ship_mode
    LEFT JOIN times_by_spelling bought ON bought.text = o.order_purchase_date
    LEFT JOIN times_by_spelling approved ON approved.text = o.order_approved_at
    LEFT JOIN times_by_spelling picked ON picked.text = o.order_delivered_carrier_date
    LEFT JOIN times_by_spelling delivered ON delivered.text = o.order_delivered_customer_date
    LEFT JOIN times_by_spelling estimated ON estimated.text = o.order_estimated_delivery_date
)
