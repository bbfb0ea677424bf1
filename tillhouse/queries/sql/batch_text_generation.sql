SELECT doc_id, length(doc_text) || ':' || sha256(doc_text) AS response_text FROM indexed_notes
