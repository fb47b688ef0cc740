SELECT word, sum(uses)::BIGINT AS occurrences, count(*) AS spelling_count,
       first(token ORDER BY uses DESC, token) AS top_spelling,
       coalesce(sum(uses) FILTER (regexp_matches(token, '[0-9]|[^\x00-\x7F]')), 0)::BIGINT AS lossy_count
FROM (SELECT word, token, count(*) AS uses FROM corpus_tokens GROUP BY ALL)
GROUP BY word
