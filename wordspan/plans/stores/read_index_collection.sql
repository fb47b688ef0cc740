SELECT segment_id, word, doc_frequency, postings FROM index_entries
