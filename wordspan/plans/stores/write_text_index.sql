SELECT segment_id, word,
       word || ', ' || count(*) || ', ['
            || string_agg('(' || doc_id || ', ' || positions::VARCHAR || ')', ', ' ORDER BY doc_id)
            || ']' AS line_text
FROM collection_postings ANTI JOIN index_lines USING (segment_id)
WHERE doc_id != ''
  AND NOT regexp_matches(doc_id, '[,"\r\n]|^[ \t-\r]|[ \t-\r]$')
  AND NOT regexp_matches(word, '[,"\r\n]|^[ \t-\r]|[ \t-\r]$')
GROUP BY segment_id, word
