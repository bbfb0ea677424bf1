SELECT entity, record_id, source_file, make_timestamp(epoch_us(ingested_at)) AS ingested_at,
       failure_reasons, len(string_split(failure_reasons, ';'))::INTEGER AS reason_count
FROM verdicts
WHERE failure_reasons <> ''
