SELECT segment_id, doc_id,
       string_agg(word, ' ' ORDER BY pos) AS recovered_text,
       count(*)::INTEGER AS token_count,
       (max(pos)::BIGINT + 1 - count(*))::INTEGER AS missing_count,
       (count(*) FILTER (claims > 1))::INTEGER AS clash_count
FROM (
    SELECT segment_id, doc_id, pos, min(word) AS word, count(*) AS claims
    FROM collection_places WHERE pos >= 0 GROUP BY segment_id, doc_id, pos
)
GROUP BY segment_id, doc_id
