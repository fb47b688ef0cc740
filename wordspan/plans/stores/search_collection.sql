SELECT query_id, segment_id, doc_id, positions FROM collection_hits
