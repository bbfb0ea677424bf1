SELECT region_key, product_id, region_name, product_name,
       coalesce(selling_regions, 0) AS selling_regions,
       coalesce(sold, 0)::DOUBLE AS sales_elsewhere,
       coalesce(units, 0)::DOUBLE AS quantity_elsewhere,
       last_sold_date,
       row_number() OVER (PARTITION BY region_key ORDER BY coalesce(sold, 0) DESC, product_id) AS gap_rank
FROM dim_region
CROSS JOIN (SELECT product_id, min(product_name) AS product_name FROM dim_product GROUP BY ALL)
ANTI JOIN fact_sales USING (region_key, product_id)
LEFT JOIN (SELECT product_id, count(DISTINCT region_key) AS selling_regions, sum(sales_amount) AS sold,
                  sum(quantity) AS units, max(order_date) AS last_sold_date
           FROM decimal_sales
           GROUP BY ALL) USING (product_id)
