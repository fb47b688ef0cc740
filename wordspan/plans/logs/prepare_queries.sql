SELECT search_id,
       CASE WHEN query_text IS NOT NULL THEN coalesce(joined, '') END AS normalized,
       coalesce(kept, []) AS terms,
       coalesce(joined != '', false) AS is_valid
FROM searches LEFT JOIN (
    SELECT id::BIGINT AS search_id, string_agg(word, ' ' ORDER BY pos) AS joined,
           list(word ORDER BY pos) FILTER (word != '') AS kept
    FROM tokens WHERE origin = 'searches' GROUP BY id
) USING (search_id)
