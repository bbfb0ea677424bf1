WITH region_choices AS (
    SELECT list(name ORDER BY name) AS region_names
    FROM range(1, 32) AS masks (mask),
         (VALUES (1, 'Central'), (2, 'East'), (4, 'North'), (8, 'South'), (16, 'West'))
             AS known (flag, name)
    WHERE (mask & flag) > 0
    GROUP BY mask
), segment_choices AS (
    SELECT list(name ORDER BY name) AS segment_names
    FROM range(1, 8) AS masks (mask),
         (VALUES (1, 'Consumer'), (2, 'Corporate'), (4, 'Home Office')) AS known (flag, name)
    WHERE (mask & flag) > 0
    GROUP BY mask
)
SELECT array_to_string(region_names, ',') AS regions,
       array_to_string(segment_names, ',') AS segments,
       coalesce(sum(sales_amount), 0)::DOUBLE AS total_revenue,
       coalesce(sum(profit), 0)::DOUBLE AS total_profit,
       count(DISTINCT order_id) AS total_orders,
       trunc(coalesce(sum(quantity), 0))::BIGINT AS total_quantity,
       round(coalesce(100 * total_profit / nullif(total_revenue, 0), 0)::DECIMAL(38, 10), 1)::DOUBLE
           AS profit_margin_pct
FROM (SELECT * FROM region_choices, segment_choices)
LEFT JOIN (SELECT * FROM decimal_sales WHERE region_name IS NOT NULL)
  ON (len(region_names) = 5 OR list_contains(region_names, region_name))
 AND (len(segment_names) = 3 OR list_contains(segment_names, customer_segment))
GROUP BY regions, segments
