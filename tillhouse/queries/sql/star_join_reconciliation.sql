SELECT entity, outcome, count(fact_rows) AS row_count, coalesce(sum(amount), 0) AS amount,
       coalesce(sum(fact_rows), 0)::BIGINT AS fact_rows
FROM (VALUES ('transactions'), ('returns')) AS entities (entity)
JOIN (VALUES ('rejected'), ('no_order'), ('no_customer'), ('loaded')) AS outcomes (outcome) ON true
LEFT JOIN (
    SELECT entity, amount,
           CASE WHEN failure_reasons <> '' THEN 'rejected'
                WHEN matches IS NULL THEN 'no_order'
                WHEN matches = 0 THEN 'no_customer'
                ELSE 'loaded'
           END AS outcome,
           if(failure_reasons = '', coalesce(matches, 0), 0) AS fact_rows
    FROM (
        SELECT 'transactions' AS entity, order_id, sales_amount AS amount, failure_reasons
        FROM staged_transactions
        UNION ALL
        SELECT 'returns', order_id, refund_amount, failure_reasons FROM staged_returns
    )
    LEFT JOIN (
        SELECT order_id, count(region_key) AS matches
        FROM staged_orders LEFT JOIN dim_customer USING (customer_id)
        WHERE failure_reasons = ''
        GROUP BY order_id
    ) USING (order_id)
) USING (entity, outcome)
GROUP BY entity, outcome
