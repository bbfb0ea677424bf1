SELECT customer_id, customer_email, customer_name, segment AS customer_segment,
       region AS region_name,
       coalesce(list_position(['East', 'West', 'North', 'South', 'Central'], region), 99)::INTEGER
           AS region_key,
       country, city, state, postal_code, source_file, ingested_at
FROM staged_customers
WHERE failure_reasons = ''
