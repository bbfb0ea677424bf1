SELECT column_name, column_position, count(nullif(text, '')) AS value_count,
       count(number) AS numeric_count, value_count = numeric_count AS is_promoted
FROM extract_cells
GROUP BY column_name, column_position
