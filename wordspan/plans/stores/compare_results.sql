SELECT query_id, segment_id, doc_id, t.positions AS left_positions, c.positions AS right_positions,
       t.positions IS NOT DISTINCT FROM c.positions AS agree
FROM text_hits t FULL JOIN collection_hits c USING (query_id, segment_id, doc_id)
WHERE segment_id IN (FROM shared_segments)
