SELECT if(failure_reasons = '', trim(vendor_id, ' '), vendor_id) AS vendor_id,
       if(failure_reasons = '', trim(vendor_name, ' '), vendor_name) AS vendor_name,
       source_file, ingested_at, failure_reasons
FROM (
    SELECT *,
       concat_ws(';',
           CASE WHEN coalesce(trim(vendor_id, ' '), '') = '' THEN 'null_vendor_id' END,
           CASE WHEN coalesce(trim(vendor_name, ' '), '') = '' THEN 'null_vendor_name' END
       ) AS failure_reasons
    FROM raw_vendors
)
