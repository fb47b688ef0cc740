WITH save_matches AS (
    SELECT phrase, change_id, pos - slot AS start, slot_count
    FROM phrase_slots JOIN save_tokens USING (word) GROUP BY ALL HAVING count(*) = slot_count
),
ever_found AS (
    SELECT search_id, searched_at, doc_id, change_id
    FROM searches JOIN search_phrases USING (search_id) JOIN (
        SELECT phrase, doc_id, NULL AS change_id FROM phrase_matches
        UNION ALL SELECT phrase, doc_id, change_id FROM save_matches JOIN changes USING (change_id)
    ) USING (phrase)
),
found_then AS (
    FROM ever_found f
    WHERE f.change_id IS NOT DISTINCT FROM (
        SELECT arg_max(c.change_id, (c.changed_at, c.change_id)) FROM changes c
        WHERE c.doc_id = f.doc_id AND c.changed_at <= f.searched_at
    )
)
SELECT search_id, count(DISTINCT doc_id) AS doc_count, count(doc_id) AS match_count
FROM searches LEFT JOIN found_then USING (search_id) GROUP BY search_id
