WITH words AS (
    SELECT segment_id, word, count(DISTINCT doc_id) AS docs, count(pos) AS positions
    FROM index_entries LEFT JOIN collection_places USING (segment_id, word)
    GROUP BY ALL
)
SELECT segment_id,
       count(*) AS entry_count,
       (SELECT count(DISTINCT doc_id) FROM collection_places p WHERE p.segment_id = words.segment_id) AS doc_count,
       sum(docs)::BIGINT AS posting_count,
       sum(positions)::BIGINT AS position_count,
       count(*) FILTER (docs = 1) AS single_doc_words,
       first(word ORDER BY positions DESC, word) AS heaviest_word,
       max(positions) AS heaviest_positions
FROM words GROUP BY segment_id
