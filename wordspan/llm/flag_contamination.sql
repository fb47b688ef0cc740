WITH worded AS NOT MATERIALIZED (
    -- In the scripts without spaces, each character is a word.
    SELECT is_item, id, regexp_extract_all(regexp_replace(
        lower(text),
        '[\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{A4CF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]',
        ' \0 ', 'g'
    ), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents)
),
items AS (
    SELECT DISTINCT id AS item_id, words, least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0
),
item_shingles AS (
    SELECT item_id, words, len(shingles) AS size, unnest(shingles) AS shingle
    FROM (SELECT *, list_distinct([array_to_string(words[i:i + width - 1], ' ')
                                   FOR i IN range(1, len(words) - width + 2)]) AS shingles
          FROM items)
),
document_shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM (SELECT id AS doc_id, words FROM worded WHERE NOT is_item),
         (SELECT DISTINCT width FROM items)
),
contained AS (
    SELECT doc_id, len(words) AS item_words, count(*) / size AS containment
    FROM document_shingles JOIN item_shingles USING (shingle)
    GROUP BY doc_id, item_id, words, size
    HAVING containment >= 0.8
)
SELECT doc_id,
       count(containment) > 0 AS contaminated,
       count(containment) AS n_items,
       coalesce(max(containment), 0) AS containment,
       coalesce(max(item_words), 0) AS longest_item_words
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
