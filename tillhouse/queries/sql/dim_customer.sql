SELECT * EXCLUDE (source_file, ingested_at) FROM registrations
