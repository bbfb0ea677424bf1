SELECT vendor_name, round(sum(sales_amount), 2)::DOUBLE AS vendor_gross_sales,
       round(coalesce(100 * sum(profit)::DOUBLE / nullif(vendor_gross_sales, 0), 0)
             ::DECIMAL(38, 10), 1)::DOUBLE AS profit_margin_pct,
       row_number() OVER (ORDER BY sum(sales_amount) DESC, vendor_name)::INTEGER AS sales_rank
FROM decimal_sales
JOIN dim_vendor USING (vendor_id)
WHERE region_name IS NOT NULL
GROUP BY vendor_name
QUALIFY sales_rank <= 10
