SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, doc_id))::INTEGER AS hit_rank,
       doc_id, count(*)::INTEGER AS match_count, min(start) AS first_pos,
       count(*) OVER (PARTITION BY query_id) AS total_docs
FROM query_matches GROUP BY query_id, doc_id
QUALIFY hit_rank <= 10
