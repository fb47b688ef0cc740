-- Relations that the statements of several queries use. DuckDB's \s lacks the vertical tab, so whitespace
-- is spelled out as [ \t-\r].
WITH
changes AS (SELECT DISTINCT * FROM file_changes),
searches AS (SELECT DISTINCT * FROM search_log),
winning_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1
),
texts AS NOT MATERIALIZED (
    SELECT 'corpus' AS origin, doc_id AS id, body AS text FROM corpus_files
    UNION ALL SELECT 'documents', doc_id::VARCHAR, text FROM documents
    UNION ALL SELECT 'saves', change_id::VARCHAR, body FROM changes WHERE NOT is_deleted
    UNION ALL SELECT 'queries', query_id::VARCHAR, query_text FROM phrase_queries
    UNION ALL SELECT 'searches', search_id::VARCHAR, query_text FROM searches
    UNION ALL SELECT 'passages', item_id::VARCHAR, text FROM benchmark
),
tokens AS NOT MATERIALIZED (
    SELECT origin, id, (number - 1)::INTEGER AS pos, token,
           lower(regexp_replace(token, '[^a-zA-Z]', '', 'g')) AS word
    FROM (
        SELECT origin, id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS number
        FROM (
            SELECT origin, id,
                   regexp_split_to_array(regexp_replace(text, '[ \t-\r]+$', ''), '[ \t-\r]+') AS pieces
            FROM texts
            WHERE NOT regexp_full_match(text, '[ \t-\r]+')
        )
    )
),
corpus_tokens AS (SELECT id AS doc_id, pos, token, word FROM tokens WHERE origin = 'corpus'),
document_tokens AS (SELECT id AS doc_id, pos, word FROM tokens WHERE origin = 'documents'),
save_tokens AS (SELECT id::BIGINT AS change_id, pos, word FROM tokens WHERE origin = 'saves'),
changed_corpus_tokens AS (
    SELECT doc_id, pos, word FROM corpus_tokens ANTI JOIN changes USING (doc_id)
    UNION ALL SELECT doc_id, pos, word FROM save_tokens JOIN winning_changes USING (change_id)
),
feed_words AS (SELECT *, lower(regexp_replace(token, '[^a-zA-Z \t-\r]', '', 'g')) AS word FROM token_feed),
corpus_postings AS (SELECT word, doc_id, list(pos ORDER BY pos) AS positions FROM corpus_tokens GROUP BY ALL),
corpus_counts AS (SELECT doc_id, word, count(*) AS occurrences FROM corpus_tokens WHERE word != '' GROUP BY ALL),
corpus_vocabulary AS (SELECT word, count(*)::INTEGER AS doc_frequency FROM corpus_counts GROUP BY ALL),
corpus_pairs AS (
    SELECT a.doc_id, a.pos, a.word AS first_word, b.word AS second_word
    FROM corpus_tokens a JOIN corpus_tokens b ON a.doc_id = b.doc_id AND a.pos + 1 = b.pos
    WHERE a.word != '' AND b.word != ''
),

-- One row per term of a query. A phrase matches at a start from which all its slots are filled.
slots AS NOT MATERIALIZED (
    SELECT origin, id, word,
           (row_number() OVER (PARTITION BY origin, id ORDER BY pos) - 1)::INTEGER AS slot,
           (count(*) OVER (PARTITION BY origin, id))::INTEGER AS slot_count
    FROM tokens WHERE word != ''
),
query_slots AS (SELECT id::BIGINT AS query_id, word, slot, slot_count FROM slots WHERE origin = 'queries'),
search_slots AS (SELECT id::BIGINT AS search_id, word, slot, slot_count FROM slots WHERE origin = 'searches'),
query_terms AS (
    SELECT query_id, word, count(*) OVER (PARTITION BY query_id) AS term_count
    FROM (SELECT DISTINCT query_id, word FROM query_slots)
),
search_phrases AS (SELECT search_id, string_agg(word, ' ' ORDER BY slot) AS phrase FROM search_slots GROUP BY ALL),
phrase_slots AS (
    SELECT DISTINCT phrase, word, slot, slot_count FROM search_slots JOIN search_phrases USING (search_id)
),
query_matches AS (
    SELECT query_id, doc_id, pos - slot AS start, slot_count
    FROM query_slots JOIN corpus_tokens USING (word) GROUP BY ALL HAVING count(*) = slot_count
),
phrase_matches AS (
    SELECT phrase, doc_id, pos - slot AS start, slot_count
    FROM phrase_slots JOIN corpus_tokens USING (word) GROUP BY ALL HAVING count(*) = slot_count
),
passage_hits AS (
    SELECT query_id, doc_id, list(start ORDER BY start) AS positions
    FROM (
        SELECT id::BIGINT AS query_id, doc_id, pos - slot AS start, slot_count
        FROM slots JOIN document_tokens USING (word) WHERE origin = 'passages'
        GROUP BY ALL HAVING count(*) = slot_count
    )
    GROUP BY ALL
),

-- The two stores, down to one row per segment, word, document and position.
split_lines AS (
    SELECT segment_id, regexp_extract(line_text, '^([^,]*),([^,]*),(.*)$', ['word', 'count', 'rest']) AS fields
    FROM index_lines WHERE regexp_full_match(line_text, '[^\r\n]*,[^\r\n]*,[^\r\n]*')
),
line_entries AS (
    SELECT * FROM (
        SELECT segment_id,
               regexp_replace(fields.word, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS word,
               try_cast(regexp_extract(fields.count, '^[ \t-\r]*([+-]?\d+)[ \t-\r]*$', 1) AS INTEGER)
                   AS doc_frequency,
               [{'doc_id': replace(regexp_extract(found, '^\([ \t-\r]*([^,]*?)[ \t-\r]*,', 1), '"', ''),
                 'positions': [try_cast(regexp_extract(piece, '^[ \t-\r]*(\d+)[ \t-\r]*$', 1) AS INTEGER)
                               FOR piece IN string_split(regexp_extract(found, '\[([^\[]*)\]\)$', 1), ',')]}
                FOR found IN regexp_extract_all(fields.rest, '\([^,]+,[ \t-\r]*\[[\d, \t-\r]+\]\)')] AS postings
        FROM split_lines
    )
    WHERE doc_frequency IS NOT NULL
      AND len([p FOR p IN postings IF list_count(p.positions) < len(p.positions)]) = 0
),
text_places AS (
    SELECT DISTINCT segment_id, word, posting.doc_id, unnest(posting.positions) AS pos
    FROM (SELECT segment_id, word, unnest(postings) AS posting FROM line_entries)
),
collection_places AS (
    SELECT DISTINCT * FROM (
        SELECT segment_id, word, posting.doc_id, unnest(posting.positions) AS pos
        FROM (SELECT segment_id, word, unnest(postings) AS posting FROM index_entries)
    )
    WHERE doc_id IS NOT NULL AND pos IS NOT NULL
),
text_postings AS (
    SELECT segment_id, word, doc_id, list(pos ORDER BY pos) AS positions FROM text_places GROUP BY ALL
),
collection_postings AS (
    SELECT segment_id, word, doc_id, list(pos ORDER BY pos) AS positions FROM collection_places GROUP BY ALL
),
shared_segments AS (SELECT segment_id FROM index_lines INTERSECT SELECT segment_id FROM index_entries),
text_hits AS (
    SELECT query_id, segment_id, doc_id, list(start ORDER BY start) AS positions
    FROM (
        SELECT query_id, segment_id, doc_id, pos - slot AS start, slot_count
        FROM query_slots JOIN text_places USING (word) GROUP BY ALL HAVING count(*) = slot_count
    )
    GROUP BY ALL
),
collection_hits AS (
    SELECT query_id, segment_id, doc_id, list(start ORDER BY start) AS positions
    FROM (
        SELECT query_id, segment_id, doc_id, pos - slot AS start, slot_count
        FROM query_slots JOIN collection_places USING (word) GROUP BY ALL HAVING count(*) = slot_count
    )
    GROUP BY ALL
)
