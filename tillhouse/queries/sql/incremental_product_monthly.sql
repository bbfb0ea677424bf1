SELECT * FROM agg_product_region_monthly
