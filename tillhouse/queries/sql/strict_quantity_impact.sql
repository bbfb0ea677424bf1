SELECT year_month, count(*) AS default_lines, sum(sales_amount)::DOUBLE AS default_sales,
       count(*) FILTER (quantity > 0) AS strict_lines,
       coalesce(sum(sales_amount) FILTER (quantity > 0), 0)::DOUBLE AS strict_sales
FROM decimal_sales
GROUP BY year_month
