SELECT entity, expectation, passed_count, row_count - passed_count AS failed_count
FROM (
    SELECT 'customers', 'valid_customer_id', count(*), count(customer_id)
    FROM staged_customers WHERE failure_reasons = ''
    UNION ALL
    SELECT 'orders', 'valid_order_id', count(*), count(order_id)
    FROM staged_orders WHERE failure_reasons = ''
    UNION ALL
    SELECT 'orders', 'valid_customer_id', count(*), count(customer_id)
    FROM staged_orders WHERE failure_reasons = ''
    UNION ALL
    SELECT 'orders', 'valid_purchase_date', count(*), count(order_purchase_date)
    FROM staged_orders WHERE failure_reasons = ''
    UNION ALL
    SELECT 'orders', 'valid_vendor_id', count(*),
           count(*) FILTER (regexp_full_match(vendor_id, 'VEN[0-9][0-9]'))
    FROM staged_orders WHERE failure_reasons = ''
    UNION ALL
    SELECT 'transactions', 'valid_order_id', count(*), count(order_id)
    FROM staged_transactions WHERE failure_reasons = ''
    UNION ALL
    SELECT 'transactions', 'valid_product_id', count(*), count(product_id)
    FROM staged_transactions WHERE failure_reasons = ''
    UNION ALL
    SELECT 'returns', 'valid_order_id', count(*), count(order_id)
    FROM staged_returns WHERE failure_reasons = ''
    UNION ALL
    SELECT 'returns', 'valid_refund_amount', count(*), count(refund_amount)
    FROM staged_returns WHERE failure_reasons = ''
    UNION ALL
    SELECT 'returns', 'valid_return_date', count(*), count(return_date)
    FROM staged_returns WHERE failure_reasons = ''
    UNION ALL
    SELECT 'products', 'valid_product_id', count(*), count(product_id)
    FROM staged_products WHERE failure_reasons = ''
    UNION ALL
    SELECT 'vendors', 'valid_vendor_id', count(*), count(vendor_id)
    FROM staged_vendors WHERE failure_reasons = ''
) AS counts (entity, expectation, row_count, passed_count)
