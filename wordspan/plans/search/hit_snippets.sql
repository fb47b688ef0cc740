WITH pieces AS (
    SELECT doc_id, unnest(found) AS piece, generate_subscripts(found, 1) AS pos
    FROM (SELECT doc_id, regexp_extract_all(body, '[^ \t-\r]*[ \t-\r]+') AS found FROM corpus_files)
),
offsets AS (
    SELECT doc_id, pos AS start,
           sum(length(piece)) OVER so_far AS chars,
           sum(length(piece) - length(replace(piece, chr(10), ''))) OVER so_far AS line_feeds
    FROM pieces WINDOW so_far AS (PARTITION BY doc_id ORDER BY pos)
),
shown AS (SELECT *, unnest(range(start - 5, start + slot_count + 5)) AS pos FROM query_matches)
SELECT query_id, doc_id, start AS pos,
       coalesce(chars, 0)::INTEGER AS char_offset,
       (1 + coalesce(line_feeds, 0))::INTEGER AS line_number,
       snippet
FROM (
    SELECT query_id, doc_id, start, string_agg(token, ' ' ORDER BY pos) AS snippet
    FROM shown JOIN corpus_tokens USING (doc_id, pos) WHERE token != '' GROUP BY ALL
)
LEFT JOIN offsets USING (doc_id, start)
