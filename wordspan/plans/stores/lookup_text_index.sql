SELECT segment_id, word, doc_id, positions FROM text_postings SEMI JOIN query_terms USING (word)
