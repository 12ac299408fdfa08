WITH {{KEYWORDS}},
u AS (SELECT CAST(date_trunc('week', CAST(asked_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
             unnest(keywords) AS keyword FROM clean),
w AS (SELECT week_start, keyword, count(*) AS uses FROM u GROUP BY 1, 2),
f AS (SELECT min(CAST(date_trunc('week', CAST(asked_at AT TIME ZONE 'UTC' AS DATE)) AS DATE)) AS first_week
      FROM clean),
g AS (
  SELECT w.week_start, w.keyword, w.uses, w.uses - coalesce(p.uses, 0) AS growth
  FROM w LEFT JOIN w p ON p.keyword = w.keyword AND p.week_start = CAST(w.week_start - INTERVAL 7 DAY AS DATE)
  CROSS JOIN f
  WHERE w.week_start > f.first_week
)
SELECT week_start, rank::INTEGER AS rank, keyword, uses::BIGINT AS uses, growth::BIGINT AS growth FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, keyword) AS rank
  FROM g WHERE growth > 0
) WHERE rank <= 10
