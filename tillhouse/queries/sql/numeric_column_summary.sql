SELECT column_name, count(number) AS value_count, coalesce(sum(number), 0) AS total_value,
       avg(number) AS mean_value, min(number) AS min_value, max(number) AS max_value
FROM extract_cells
GROUP BY column_name, column_position
HAVING count(number) = count(nullif(text, ''))
ORDER BY column_position
LIMIT 3
