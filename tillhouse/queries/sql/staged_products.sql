SELECT *,
       concat_ws(';',
           CASE WHEN coalesce(trim(product_id, ' '), '') = '' THEN 'null_product_id' END,
           CASE WHEN coalesce(trim(product_name, ' '), '') = '' THEN 'empty_product_name' END
       ) AS failure_reasons
FROM raw_products
