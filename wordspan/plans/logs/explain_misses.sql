WITH terms AS (
    SELECT phrase, word, coalesce(doc_frequency, 0) AS frequency, count(*) OVER (PARTITION BY phrase) AS needed
    FROM (SELECT DISTINCT phrase, word FROM phrase_slots ANTI JOIN phrase_matches USING (phrase))
    LEFT JOIN corpus_vocabulary USING (word)
),
together AS (
    SELECT phrase FROM terms JOIN corpus_counts USING (word) GROUP BY phrase, doc_id, needed HAVING count(*) = needed
)
SELECT phrase, searches,
       CASE WHEN min(frequency) = 0 THEN 'unknown_term'
            WHEN phrase IN (FROM together) THEN 'not_adjacent'
            ELSE 'never_together' END AS reason,
       first(word ORDER BY frequency, word) AS rarest_term,
       min(frequency) AS rarest_frequency
FROM terms JOIN (SELECT phrase, count(*) AS searches FROM search_phrases GROUP BY ALL) USING (phrase)
GROUP BY phrase, searches
