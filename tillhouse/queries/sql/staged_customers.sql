SELECT *,
       concat_ws(';',
           CASE WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'null_customer_id' END,
           CASE WHEN segment IS NULL THEN 'Not_valid_segment_or_null' END,
           CASE WHEN trim(country, ' ') <> 'United States' THEN 'non_us_country' END
       ) AS failure_reasons
FROM (
    SELECT trim(coalesce(c.customer_id, customerid, cust_id, customer_identifier), ' ')
               AS customer_id,
           coalesce(nullif(trim(coalesce(c.customer_email, email_address), ' '), ''),
                    'missing_email') AS customer_email,
           coalesce(c.customer_name, full_name) AS customer_name,
           s.canonical_value AS segment,
           country,
           if(contains(lower(source_file), 'customers_4'), c.state, c.city) AS city,
           if(contains(lower(source_file), 'customers_4'), c.city, c.state) AS state,
           postal_code,
           r.canonical_value AS region,
           trim(coalesce(c.customer_email, email_address, ''), ' ') = '' AS email_missing_flag,
           source_file,
           ingested_at
    FROM raw_customers c
    LEFT JOIN code_mapping_report s ON s.field_name = 'segment' AND s.raw_value = c.segment
    LEFT JOIN code_mapping_report r ON r.field_name = 'region' AND r.raw_value = c.region
)
