-- One row per cell, plus a row of nulls so that an empty table still has its columns.
SELECT *,
       CASE WHEN regexp_full_match(text, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
             AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE)
       END AS number
FROM (
    SELECT row_no,
           unnest(['outlet', 'outlet_code', 'takings', 'units', 'margin_pct', 'period_epoch',
                   'remark']) AS column_name,
           unnest(range(1, 8))::INTEGER AS column_position,
           unnest([outlet, outlet_code, takings, units, margin_pct, period_epoch, remark]) AS text
    FROM (SELECT * FROM adhoc_extract UNION ALL BY NAME SELECT NULL AS row_no)
)
