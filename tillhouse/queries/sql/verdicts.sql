SELECT 'customers' AS entity, customer_id AS record_id, source_file, ingested_at, failure_reasons
FROM staged_customers
UNION ALL
SELECT 'orders' AS entity, order_id AS record_id, source_file, ingested_at, failure_reasons
FROM staged_orders
UNION ALL
SELECT 'transactions' AS entity, order_id AS record_id, source_file, ingested_at, failure_reasons
FROM staged_transactions
UNION ALL
SELECT 'returns' AS entity, order_id AS record_id, source_file, ingested_at, failure_reasons
FROM staged_returns
UNION ALL
SELECT 'products' AS entity, product_id AS record_id, source_file, ingested_at, failure_reasons
FROM staged_products
UNION ALL
SELECT 'vendors' AS entity, vendor_id AS record_id, source_file, ingested_at, failure_reasons
FROM staged_vendors
