SELECT *,
       row_number() OVER (ORDER BY slow_sales DESC, region_name NULLS FIRST)::INTEGER
           AS exposure_rank
FROM (
    SELECT region_name, count(*) AS slow_count,
           sum(region_product_sales::DECIMAL(24, 6))::DOUBLE AS slow_sales,
           sum(region_product_qty::DECIMAL(24, 6))::DOUBLE AS slow_qty
    FROM slow_moving_products
    WHERE slow_moving_flag
    GROUP BY region_name
)
