WITH counts AS (
    SELECT phrase, count(DISTINCT (segment_id, doc_id)) AS hits, count(*) AS matches
    FROM (
        SELECT phrase, segment_id, doc_id, pos - slot AS start, slot_count
        FROM phrase_slots JOIN collection_places USING (word) GROUP BY ALL HAVING count(*) = slot_count
    )
    GROUP BY phrase
)
SELECT search_id, coalesce(regexp_matches(query_text, '[a-zA-Z]|[ \t-\r][^ \t-\r]'), false) AS is_valid,
       coalesce(hits, 0) AS hit_count, coalesce(matches, 0) AS match_count
FROM searches LEFT JOIN search_phrases USING (search_id) LEFT JOIN counts USING (phrase)
