WITH {{KEYWORDS}}
SELECT CAST(asked_at AT TIME ZONE 'UTC' AS DATE) AS log_date, keyword, count(*)::BIGINT AS queries
FROM (SELECT asked_at, unnest(keywords) AS keyword FROM clean) GROUP BY 1, 2
