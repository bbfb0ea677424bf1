SELECT *,
       concat_ws(';',
           CASE WHEN coalesce(trim(order_id, ' '), '') = '' OR order_id = '?'
               THEN 'null_order_id_or_not_valid' END,
           CASE WHEN return_date IS NULL THEN 'unparseable_return_date' END,
           CASE WHEN refund_amount IS NULL THEN 'null_refund_amount_or_not_valid' END,
           CASE WHEN coalesce(return_reason, '?') = '?' THEN 'null_return_reason_or_not_valid' END,
           CASE WHEN return_status NOT IN ('Rejected', 'Approved', 'Pending')
               THEN 'invalid_return_status' END
       ) AS failure_reasons
FROM (
    SELECT order_id, return_reason, n.number AS refund_amount, d.return_date,
           m.canonical_value AS return_status, source_file, ingested_at
    FROM returns_as_sent r
    LEFT JOIN numbers_by_spelling n ON n.text = r.refund_text
    LEFT JOIN return_date_readings d USING (date_text)
    LEFT JOIN code_mapping_report m ON m.field_name = 'return_status' AND m.raw_value = status_text
)
