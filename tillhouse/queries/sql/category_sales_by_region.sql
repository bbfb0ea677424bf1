SELECT region_key, coalesce(first_category, 'unknown') AS category, region_name,
       sum(sales_amount)::DOUBLE AS total_sales, sum(quantity)::DOUBLE AS total_quantity,
       count(DISTINCT product_id) AS product_count,
       row_number() OVER (PARTITION BY region_key ORDER BY sum(sales_amount) DESC, category)::INT
           AS sales_rank
FROM decimal_sales
LEFT JOIN (SELECT product_id, min(category) AS first_category FROM product_categories GROUP BY ALL)
    USING (product_id)
GROUP BY region_key, category, region_name
