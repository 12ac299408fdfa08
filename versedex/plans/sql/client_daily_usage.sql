WITH {{KEYWORDS}},
r AS (SELECT client_id, CAST(asked_at AT TIME ZONE 'UTC' AS DATE) AS log_date, count(*) AS queries,
             sum(CASE WHEN len(keywords) = 0 THEN 1 ELSE 0 END) AS blank FROM clean GROUP BY 1, 2),
k AS (SELECT client_id, log_date, count(DISTINCT keyword) AS distinct_keywords
      FROM (SELECT client_id, CAST(asked_at AT TIME ZONE 'UTC' AS DATE) AS log_date, unnest(keywords) AS keyword
            FROM clean) GROUP BY 1, 2)
SELECT r.client_id, r.log_date, r.queries::BIGINT AS queries, r.blank::BIGINT AS blank,
       coalesce(k.distinct_keywords, 0)::BIGINT AS distinct_keywords
FROM r LEFT JOIN k USING (client_id, log_date)
