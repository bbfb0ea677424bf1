SELECT 'product' AS doc_type,
       concat_ws('::', 'product', product_id, coalesce(m.region_name, 'unknown'),
                 coalesce(year_month, 'unknown')) AS doc_id,
       product_id AS entity_key, coalesce(m.region_name, 'unknown') AS region_name, category,
       total_sales
FROM product_categories
LEFT JOIN agg_product_region_monthly m USING (product_id)
