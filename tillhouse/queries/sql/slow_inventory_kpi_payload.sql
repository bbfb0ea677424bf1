WITH regions AS (
    SELECT region_name, slow_count, exposure_rank,
           round(r.slow_sales::DECIMAL(24, 6), 2)::DOUBLE AS slow_sales,
           round(r.slow_qty::DECIMAL(24, 6), 2)::DOUBLE AS slow_qty
    FROM slow_stock_by_region r
), products AS (
    SELECT region_name, product_id,
           p.region_product_sales::DECIMAL(24, 6) AS sold,
           p.region_product_qty::DECIMAL(24, 6) AS units,
           round(sold, 2)::DOUBLE AS region_product_sales,
           round(units, 2)::DOUBLE AS region_product_qty,
           round(p.sales_pct_rank_low::DECIMAL(24, 12), 4)::DOUBLE AS sales_pct_rank_low
    FROM slow_moving_products p
    WHERE slow_moving_flag
)
SELECT count(*) AS slow_moving_product_region_pairs,
       coalesce(round(sum(sold), 2), 0)::DOUBLE AS slow_moving_sales_exposure,
       coalesce(round(sum(units), 2), 0)::DOUBLE AS slow_moving_quantity_exposure,
       (SELECT struct_pack(region_name, slow_sales, slow_count) FROM regions
        WHERE exposure_rank = 1) AS highest_slow_inventory_region,
       (SELECT coalesce(list(struct_pack(region_name, slow_count, slow_sales, slow_qty)
                             ORDER BY exposure_rank), [])
        FROM regions) AS region_slow_inventory_breakdown,
       coalesce(list(struct_pack(region_name, product_id, region_product_sales, region_product_qty,
                                 sales_pct_rank_low)
                     ORDER BY sold, region_name NULLS FIRST, product_id)[:10], [])
           AS sample_slow_products_top_10
FROM products
