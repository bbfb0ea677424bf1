SELECT region_key, min(region_name) AS region_name
FROM dim_customer
WHERE region_name <> ''
GROUP BY region_key
