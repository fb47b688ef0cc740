WITH judged AS (
    SELECT query_id, doc_id, avg(grade) >= 2 AS is_relevant, unnest(['phrase', 'all_terms']) AS search_mode
    FROM relevance_labels SEMI JOIN corpus_files USING (doc_id) SEMI JOIN phrase_queries USING (query_id)
    WHERE grade IS NOT NULL GROUP BY query_id, doc_id
),
found AS (
    SELECT query_id, doc_id, 'phrase' AS search_mode, true AS is_found FROM query_matches
    UNION
    SELECT query_id, doc_id, 'all_terms', true FROM query_terms JOIN corpus_counts USING (word)
    GROUP BY query_id, doc_id, term_count HAVING count(*) = term_count
)
SELECT query_id, search_mode,
       count(is_found) AS found_count,
       count(*) FILTER (is_relevant) AS relevant_count,
       count(is_found) FILTER (is_relevant) / nullif(found_count, 0) AS precision_share,
       count(is_found) FILTER (is_relevant) / nullif(relevant_count, 0) AS recall_share
FROM judged LEFT JOIN found USING (query_id, doc_id, search_mode)
GROUP BY query_id, search_mode
