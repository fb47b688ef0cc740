SELECT query_id, facet, facet_value, count(DISTINCT doc_id) AS doc_count, count(*) AS match_count
FROM (
    SELECT query_id, doc_id,
           unnest(['provider', 'subject', 'year', 'all']) AS facet,
           unnest([provider, subject, year(make_timestamp(epoch_us(modified_at)))::VARCHAR, NULL]) AS facet_value
    FROM query_matches JOIN corpus_files USING (doc_id)
)
GROUP BY ALL
