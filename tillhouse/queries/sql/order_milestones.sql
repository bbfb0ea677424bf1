SELECT * EXCLUDE (customer_id, vendor_id, ship_mode, order_status, source_file, failure_reasons)
FROM conform_orders
