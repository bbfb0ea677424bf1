SELECT * REPLACE (sales_amount::DECIMAL(24, 6) AS sales_amount,
                  quantity::DECIMAL(24, 6) AS quantity,
                  profit::DECIMAL(24, 6) AS profit)
FROM fact_sales
LEFT JOIN dim_region USING (region_key)
