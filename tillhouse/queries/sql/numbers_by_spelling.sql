-- Every spelling of a finite number in the feeds' figures.
SELECT text, TRY_CAST(text AS DOUBLE) + 0.0 AS number
FROM (
    SELECT unnest([sales_text, quantity, discount_text, profit]) AS text FROM lines_as_sent
    UNION
    SELECT refund_text FROM returns_as_sent
)
WHERE regexp_full_match(text, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
  AND isfinite(TRY_CAST(text AS DOUBLE))
