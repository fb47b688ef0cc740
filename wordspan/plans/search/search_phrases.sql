SELECT query_id, doc_id, positions FROM passage_hits
