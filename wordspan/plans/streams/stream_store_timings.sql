SELECT hour_start, store, count(*) AS searches, count(ms) AS timed_searches, avg(ms) AS mean_ms, max(ms) AS max_ms
FROM (
    SELECT to_timestamp(floor(epoch(searched_at) / 3600) * 3600) AS hour_start, store,
           CASE WHEN isfinite(elapsed_ms) AND elapsed_ms >= 0 THEN elapsed_ms END AS ms
    FROM searches
)
GROUP BY ALL
