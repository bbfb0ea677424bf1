SELECT entity,
       count(*) FILTER (failure_reasons = '') AS accepted_count,
       count(*) FILTER (failure_reasons <> '') AS rejected_count
FROM (VALUES ('customers'), ('orders'), ('transactions'), ('returns'), ('products'), ('vendors'))
    AS entities (entity)
LEFT JOIN verdicts USING (entity)
GROUP BY entity
