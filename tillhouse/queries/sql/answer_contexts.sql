SELECT question_id, question,
       coalesce(list(doc_id ORDER BY hit_rank) FILTER (doc_id IS NOT NULL), []) AS doc_ids,
       coalesce(string_agg(doc_text, chr(10) || chr(10) ORDER BY hit_rank), '') AS context
FROM analyst_questions
LEFT JOIN top_k_retrieval USING (question_id)
LEFT JOIN indexed_notes USING (doc_id)
GROUP BY question_id, question
