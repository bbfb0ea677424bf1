SELECT field_name, raw_value,
       CASE
           WHEN field_name = 'segment' AND code = 'CORP' THEN 'Corporate'
           WHEN field_name = 'segment' AND code IN ('CONS', 'COSUMER') THEN 'Consumer'
           WHEN field_name = 'segment' AND code = 'HO' THEN 'Home Office'
           WHEN field_name = 'region' AND code = 'E' THEN 'East'
           WHEN field_name = 'region' AND code = 'W' THEN 'West'
           WHEN field_name = 'region' AND code = 'N' THEN 'North'
           WHEN field_name = 'region' AND code = 'S' THEN 'South'
           WHEN field_name = 'region' AND code = 'C' THEN 'Central'
           WHEN field_name = 'return_status' AND code = 'RJCTD' THEN 'Rejected'
           WHEN field_name = 'ship_mode' AND regexp_matches(code, '1ST|FIRST') THEN 'First Class'
           WHEN field_name = 'ship_mode' AND regexp_matches(code, '2ND|SECOND') THEN 'Second Class'
           WHEN field_name = 'ship_mode' AND regexp_matches(code, 'STD|STANDARD')
               THEN 'Standard Class'
           WHEN field_name = 'ship_mode' AND contains(code, 'SAME') THEN 'Same Day'
           WHEN field_name = 'ship_mode' AND code = '' THEN 'Unknown'
           ELSE array_to_string(
               [upper(word[1]) || word[2:] FOR word IN string_split(lower(trimmed), ' ')], ' ')
       END AS canonical_value,
       row_count
FROM (
    SELECT field_name, raw_value, trim(raw_value, ' ') AS trimmed,
           upper(trim(raw_value, ' ')) AS code, count(*) AS row_count
    FROM (
        SELECT 'segment' AS field_name, segment AS raw_value FROM raw_customers
        UNION ALL SELECT 'region', region FROM raw_customers
        UNION ALL SELECT 'ship_mode', ship_mode FROM raw_orders
        UNION ALL SELECT 'return_status', status_text FROM returns_as_sent
    )
    WHERE raw_value IS NOT NULL
    GROUP BY field_name, raw_value
)
