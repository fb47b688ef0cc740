SELECT doc_id, pos, token, word FROM feed_words
