SELECT segment_id, doc_id, positions FROM collection_postings WHERE word = 'the'
