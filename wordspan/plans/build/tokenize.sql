SELECT doc_id, pos, token FROM corpus_tokens
