SELECT coalesce(orderid, order_id) AS order_id,
       coalesce(reason, return_reason) AS return_reason,
       replace(regexp_replace(trim(coalesce(amount, refund_amount), ' '), '^\$', ''), ',', '')
           AS refund_text,
       trim(coalesce(date_of_return, return_date), ' ') AS date_text,
       coalesce(status, return_status) AS status_text,
       source_file,
       ingested_at
FROM raw_returns
