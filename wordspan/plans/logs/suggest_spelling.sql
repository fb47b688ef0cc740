WITH unknown AS (
    SELECT word AS term, count(DISTINCT search_id) AS searches
    FROM search_slots ANTI JOIN corpus_vocabulary USING (word) GROUP BY ALL
)
SELECT term, searches, word AS suggestion, levenshtein(term, word)::INTEGER AS edit_distance, doc_frequency
FROM unknown LEFT JOIN corpus_vocabulary
ON CASE WHEN abs(length(term) - length(word)) <= 2 THEN levenshtein(term, word) <= 2 END
QUALIFY row_number() OVER (PARTITION BY term ORDER BY edit_distance, doc_frequency DESC, word) = 1
