SELECT date_text,
       arg_min(day, preference) FILTER (day IS NOT NULL) AS return_date,
       arg_min(label, preference) FILTER (day IS NOT NULL) AS matched_format,
       count(DISTINCT day) > 1 AS is_ambiguous,
       row_count
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, shape) AND NOT contains(date_text, '0000')
               THEN TRY_CAST(regexp_replace(date_text, shape, year_first) AS DATE)
           END AS day
    FROM (SELECT date_text, count(*) AS row_count FROM returns_as_sent GROUP BY date_text),
         (VALUES (1, 'yyyy-MM-dd', '(\d{4})-(\d\d)-(\d\d)', '\1-\2-\3'),
                 (2, 'MM-dd-yyyy', '(\d\d)-(\d\d)-(\d{4})', '\3-\1-\2'),
                 (3, 'dd-MM-yyyy', '(\d\d)-(\d\d)-(\d{4})', '\3-\2-\1'),
                 (4, 'dd/MM/yyyy', '(\d\d)/(\d\d)/(\d{4})', '\3-\2-\1'),
                 (5, 'MM/dd/yyyy', '(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2')
         ) AS formats (preference, label, shape, year_first)
)
WHERE date_text IS NOT NULL
GROUP BY date_text, row_count
