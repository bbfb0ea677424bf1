SELECT round(sum(m.total_sales::DECIMAL(24, 6)), 2)::DOUBLE AS total_sales,
       round(sum(m.total_profit::DECIMAL(24, 6)), 2)::DOUBLE AS total_profit,
       first(region_name ORDER BY m.total_sales DESC, region_key) AS top_region
FROM agg_monthly_revenue_by_region m
