SELECT search_id, coalesce(len(string_split(phrase, ' ')), 0)::INTEGER AS term_count,
       coalesce(docs, 0) AS doc_count, coalesce(matches, 0) AS match_count
FROM searches
LEFT JOIN search_phrases USING (search_id)
LEFT JOIN (SELECT phrase, count(DISTINCT doc_id) AS docs, count(*) AS matches FROM phrase_matches GROUP BY ALL)
USING (phrase)
