SELECT segment_id, word, count(*)::INTEGER AS doc_frequency,
       list({'doc_id': doc_id, 'positions': positions} ORDER BY doc_id) AS postings
FROM text_postings GROUP BY segment_id, word
UNION ALL
SELECT segment_id, word, doc_frequency, postings FROM index_entries ANTI JOIN text_postings USING (segment_id)
