WITH patterns AS (
    SELECT id::BIGINT AS query_id, lower(regexp_replace(token, '[^a-zA-Z*]', '', 'g')) AS pattern,
           (row_number() OVER (PARTITION BY id ORDER BY pos) - 1)::INTEGER AS slot,
           count(*) OVER (PARTITION BY id) AS slot_count
    FROM tokens WHERE origin = 'queries' AND word != ''
    QUALIFY bool_or(contains(token, '*')) OVER (PARTITION BY id)
),
fitting AS (FROM patterns JOIN corpus_vocabulary ON word LIKE replace(pattern, '*', '%'))
SELECT query_id, doc_id, list(start ORDER BY start) AS positions
FROM (
    SELECT query_id, doc_id, pos - slot AS start, slot_count
    FROM fitting JOIN corpus_tokens USING (word) GROUP BY ALL HAVING count(*) = slot_count
)
GROUP BY ALL
