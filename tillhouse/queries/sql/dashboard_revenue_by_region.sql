SELECT region_name, round(sum(sales_amount), 2)::DOUBLE AS revenue,
       round(coalesce(sum(s.profit), 0), 2)::DOUBLE AS profit,
       row_number() OVER (ORDER BY sum(sales_amount) DESC, region_name)::INTEGER AS revenue_rank
FROM decimal_sales s
WHERE region_name IS NOT NULL
GROUP BY region_name
