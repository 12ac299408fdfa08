WITH {{KEYWORDS}},
asked AS (SELECT DISTINCT log_id, array_to_string(list_sort(keywords), ' ') AS query_key FROM clean WHERE len(keywords) > 0)
SELECT query_key, head_depth, count(*) AS runs, quantile_disc(took_us, 0.5) AS p50_us, quantile_disc(took_us, 0.95) AS p95_us
FROM search_timings JOIN asked USING (log_id) WHERE took_us IS NOT NULL GROUP BY ALL
