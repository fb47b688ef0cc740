SELECT word,
       row_number() OVER (ORDER BY word) - 1 AS word_rank,
       doc_frequency,
       (sum(doc_frequency) OVER (ORDER BY word) - doc_frequency)::BIGINT AS first_posting
FROM (SELECT word, count(DISTINCT doc_id)::INTEGER AS doc_frequency FROM corpus_tokens GROUP BY word)
