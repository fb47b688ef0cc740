WITH results AS (
    SELECT store, query_id, segment_id,
           string_agg('(' || doc_id || ', ' || positions::VARCHAR || ')', ' ' ORDER BY doc_id) AS result
    FROM (SELECT 'text' AS store, * FROM text_hits UNION ALL SELECT 'collection', * FROM collection_hits)
    GROUP BY ALL
)
SELECT query_id, segment_id,
       CASE WHEN length(query_text) > 50 THEN query_text[:47] || '...' ELSE query_text END AS label,
       coalesce(regexp_matches(query_text, '[a-zA-Z]|[ \t-\r][^ \t-\r]'), false) AS is_valid,
       CASE WHEN is_valid THEN coalesce(t.result, '') END AS text_result,
       CASE WHEN is_valid THEN coalesce(c.result, '') END AS collection_result,
       text_result = collection_result AS agree
FROM (SELECT *, unnest((SELECT list(segment_id) FROM shared_segments)) AS segment_id FROM phrase_queries)
LEFT JOIN (FROM results WHERE store = 'text') t USING (query_id, segment_id)
LEFT JOIN (FROM results WHERE store = 'collection') c USING (query_id, segment_id)
