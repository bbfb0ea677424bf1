SELECT product_id,
       coalesce(nullif(coalesce(categories, p.category, sub_category), ''), 'unknown') AS category
FROM dim_product p
