SELECT * REPLACE (nullif(return_reason, '') AS return_reason) FROM fact_return
