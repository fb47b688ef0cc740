WITH conditions AS (
    SELECT DISTINCT id::BIGINT AS query_id, word, starts_with(token, '-') AS is_excluded,
           count(*) FILTER (token = 'OR') OVER (PARTITION BY id ORDER BY pos) AS alternative
    FROM tokens WHERE origin = 'queries'
    QUALIFY token != 'OR' AND word != ''
),
counted AS (
    SELECT *, count(*) FILTER (NOT is_excluded) OVER (PARTITION BY query_id, alternative) AS required
    FROM conditions
)
SELECT query_id, doc_id, count(*)::INTEGER AS alternatives_met
FROM (
    SELECT query_id, doc_id, alternative, required FROM counted JOIN corpus_counts USING (word)
    GROUP BY ALL HAVING NOT bool_or(is_excluded) AND count(*) = required
)
GROUP BY query_id, doc_id
