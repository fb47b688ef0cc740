SELECT word, doc_id, positions FROM corpus_postings
