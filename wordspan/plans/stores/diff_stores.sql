SELECT segment_id, word, doc_id, t.positions AS text_positions, c.positions AS collection_positions,
       CASE WHEN c.positions IS NULL THEN 'text_only'
            WHEN t.positions IS NULL THEN 'collection_only'
            ELSE 'positions' END AS difference
FROM text_postings t FULL JOIN collection_postings c USING (segment_id, word, doc_id)
WHERE segment_id IN (FROM shared_segments) AND t.positions IS DISTINCT FROM c.positions
