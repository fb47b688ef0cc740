SELECT search_day,
       (row_number() OVER (PARTITION BY search_day ORDER BY count(*) DESC, phrase))::INTEGER AS phrase_rank,
       phrase, count(*) AS searches
FROM (SELECT search_id, make_timestamp(epoch_us(searched_at))::DATE AS search_day FROM searches)
JOIN search_phrases USING (search_id)
GROUP BY search_day, phrase
QUALIFY phrase_rank <= 10
