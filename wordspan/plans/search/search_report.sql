SELECT item_id AS query_id,
       coalesce(page, 1) AS page,
       CASE WHEN length(text) > 50 THEN text[:47] || '...' ELSE text END AS label,
       coalesce(regexp_matches(text, '[a-zA-Z]|[ \t-\r][^ \t-\r]'), false) AS is_valid,
       CASE WHEN is_valid THEN coalesce(hits, '') END AS result
FROM benchmark LEFT JOIN (
    SELECT query_id AS item_id, page,
           string_agg('(' || doc_id || ', ' || positions::VARCHAR || ')', ' ' ORDER BY doc_id) AS hits
    FROM (SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY doc_id) + 99) // 100 AS page FROM passage_hits)
    GROUP BY ALL
) USING (item_id)
