SELECT entity, source_file, issue_type, count(*) AS issue_count, file_rows,
       count(*) / file_rows AS issue_share
FROM (SELECT *, unnest(string_split(failure_reasons, ';')) AS issue_type FROM verdicts)
JOIN (SELECT entity, source_file, count(*) AS file_rows FROM verdicts GROUP BY ALL)
    USING (entity, source_file)
WHERE issue_type <> ''
GROUP BY entity, source_file, issue_type, file_rows
