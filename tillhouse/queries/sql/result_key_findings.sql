WITH chosen AS (
    SELECT arg_min(column_name, column_position) FILTER (is_promoted) AS measure_column,
           arg_min(column_name, column_position) FILTER (NOT is_promoted) AS label_column,
           (SELECT count(*) > 1 FROM adhoc_extract) AS has_lowest
    FROM promote_numeric_columns
)
SELECT measure_column, label_column,
       first(l.text ORDER BY m.number DESC, m.row_no) AS highest_label,
       max(m.number) AS highest_value,
       CASE WHEN has_lowest THEN first(l.text ORDER BY m.number, m.row_no) END AS lowest_label,
       CASE WHEN has_lowest THEN min(m.number) END AS lowest_value,
       sum(m.number) AS total_value, avg(m.number) AS mean_value
FROM chosen
JOIN extract_cells m ON m.column_name = measure_column AND m.number IS NOT NULL
LEFT JOIN extract_cells l ON l.column_name = label_column AND l.row_no = m.row_no
GROUP BY measure_column, label_column, has_lowest
