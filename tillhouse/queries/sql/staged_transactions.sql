SELECT *,
       concat_ws(';',
           CASE WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'null_order_id' END,
           CASE WHEN coalesce(trim(product_id, ' '), '') = '' THEN 'null_product_id' END,
           CASE WHEN sales_amount IS NULL THEN 'unparseable_sales' END,
           CASE WHEN quantity IS NULL THEN 'null_quantity' END,
           CASE WHEN payment_type IS NULL THEN 'null_payment_type' END,
           CASE WHEN sales_amount < 0 THEN 'negative_sales' END
       ) AS failure_reasons
FROM (
    SELECT order_id, product_id, s.number AS sales_amount, q.number AS quantity,
           d.number / if(is_percentage, 100, 1) AS discount,
           p.number AS profit, p.number IS NULL AS profit_missing_flag,
           payment_type, payment_installments, source_file, ingested_at
    FROM lines_as_sent l
    LEFT JOIN numbers_by_spelling s ON s.text = l.sales_text
    LEFT JOIN numbers_by_spelling q ON q.text = l.quantity
    LEFT JOIN numbers_by_spelling d ON d.text = l.discount_text
    LEFT JOIN numbers_by_spelling p ON p.text = l.profit
)
