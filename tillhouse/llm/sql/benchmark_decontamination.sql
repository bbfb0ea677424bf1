WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, NULL AS item_id, true AS is_document, text
    FROM documents
    UNION ALL
    SELECT NULL, NULL, item_id::VARCHAR, false, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS size, unnest([
        array_to_string(words[i:i + 12], ' ') FOR i IN generate_series(1, greatest(len(words) - 12, 1))
    ]) AS passage
    FROM worded
    WHERE NOT is_document AND len(words) > 0
), passages AS (
    SELECT row_id, size, unnest(generate_series(1, len(words) - size + 1)) AS first_word, unnest([
        array_to_string(words[i:i + size - 1], ' ') FOR i IN generate_series(1, len(words) - size + 1)
    ]) AS passage
    FROM worded, (SELECT DISTINCT size FROM windows)
    WHERE is_document
), hit_words AS (
    SELECT row_id, item_id, unnest(range(first_word, first_word + size)) AS word
    FROM passages JOIN windows USING (size, passage)
), hits AS (
    SELECT
        row_id,
        count(DISTINCT word) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words
    GROUP BY row_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (row_id)
WHERE is_document
