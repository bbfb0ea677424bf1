SELECT *,
       replace(regexp_replace(trim(sales, ' '), '^\$', ''), ',', '') AS sales_text,
       ends_with(trim(discount, ' '), '%') AS is_percentage,
       CASE WHEN is_percentage THEN replace(discount, '%', '') ELSE discount END AS discount_text
FROM raw_transactions
