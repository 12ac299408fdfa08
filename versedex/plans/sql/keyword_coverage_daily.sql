WITH {{ANALYZED}}, {{KEYWORDS}},
vocab AS (SELECT DISTINCT token FROM postings),
u AS (SELECT CAST(asked_at AT TIME ZONE 'UTC' AS DATE) AS log_date, unnest(keywords) AS token FROM clean)
SELECT log_date, count(*)::BIGINT AS uses, count(v.token)::BIGINT AS found,
       count(v.token) / count(*)::DOUBLE AS coverage
FROM u LEFT JOIN vocab v ON u.token = v.token
GROUP BY log_date
