SELECT word,
       count(*)::INTEGER AS doc_frequency,
       list({'doc_id': doc_id, 'positions': positions} ORDER BY doc_id) AS postings,
       word || ', ' || count(*) || ', ['
            || string_agg('(' || doc_id || ', ' || positions::VARCHAR || ')', ', ' ORDER BY doc_id)
            || ']' AS line_text
FROM corpus_postings SEMI JOIN (SELECT doc_id FROM corpus_files WHERE body != '') USING (doc_id)
WHERE ends_with(doc_id, '.txt') AND NOT regexp_matches(doc_id, '^[._ \t-\r]|[/:,"\r\n]')
GROUP BY word
