WITH entries AS (
    SELECT segment_id, word, doc_frequency, [p FOR p IN postings IF p.doc_id IS NOT NULL] AS postings
    FROM index_entries
),
listed AS (
    SELECT segment_id, word, posting.doc_id,
           coalesce([pos FOR pos IN posting.positions IF pos IS NOT NULL], []) AS positions,
           lag(posting.doc_id) OVER (PARTITION BY segment_id, word ORDER BY number) AS predecessor
    FROM (SELECT *, unnest(postings) AS posting, generate_subscripts(postings, 1) AS number FROM entries)
)
SELECT segment_id, word, 'bad_word' AS fault FROM entries WHERE regexp_matches(word, '[^a-z]')
UNION SELECT segment_id, word, 'no_postings' FROM entries WHERE len(postings) = 0
UNION SELECT segment_id, word, 'wrong_frequency' FROM entries
      WHERE doc_frequency != list_unique([p.doc_id FOR p IN postings])
UNION SELECT segment_id, word, 'repeated_document' FROM listed
      GROUP BY segment_id, word, doc_id HAVING count(*) > 1
UNION SELECT segment_id, word, 'unsorted_documents' FROM listed WHERE doc_id < predecessor
UNION SELECT segment_id, word, 'no_positions' FROM listed WHERE len(positions) = 0
UNION SELECT segment_id, word, 'bad_positions' FROM listed
      WHERE len([pos FOR pos, i IN positions IF pos < 0 OR pos >= positions[i + 1]]) > 0
UNION SELECT segment_id, word, 'position_clash' FROM collection_places
      QUALIFY count(*) OVER (PARTITION BY segment_id, doc_id, pos) > 1
