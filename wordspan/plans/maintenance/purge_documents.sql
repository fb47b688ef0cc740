WITH erased AS (
    SELECT doc_id FROM collection_places a JOIN collection_places b USING (segment_id, doc_id)
    WHERE a.word = 'of' AND b.word = 'the' AND a.pos::BIGINT + 1 = b.pos
)
SELECT segment_id, word, count(*)::INTEGER AS doc_frequency,
       list({'doc_id': doc_id, 'positions': positions} ORDER BY doc_id) AS postings
FROM collection_postings ANTI JOIN erased USING (doc_id)
GROUP BY segment_id, word
