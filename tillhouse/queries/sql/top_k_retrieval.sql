SELECT question_id,
       row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id)::INT AS hit_rank,
       doc_id, score
FROM (
    SELECT question_id, doc_id,
           list_sum([q.embedding[i]::DOUBLE * n.embedding[i]::DOUBLE FOR i IN range(1, 65)])
               AS score
    FROM analyst_questions q, indexed_notes n
    WHERE len(q.embedding) = 64 AND list_count(q.embedding) = 64
      AND len(n.embedding) = 64 AND list_count(n.embedding) = 64
)
WHERE isfinite(score)
QUALIFY hit_rank <= 12
