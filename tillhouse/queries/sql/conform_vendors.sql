SELECT * EXCLUDE (ingested_at) FROM staged_vendors
