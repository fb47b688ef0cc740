SELECT segment_id, word AS _id, doc_frequency AS docFrequency,
       [CASE WHEN p IS NOT NULL THEN {'docId': p.doc_id, 'positions': p.positions} END FOR p IN postings]
           AS postings
FROM index_entries
