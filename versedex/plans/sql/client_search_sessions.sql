WITH {{KEYWORDS}},
o AS (
  SELECT client_id, asked_at, CASE WHEN len(keywords) = 0 THEN 1 ELSE 0 END AS blank,
         CASE WHEN lag(asked_at) OVER w IS NULL
                OR epoch_us(asked_at) - epoch_us(lag(asked_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS opens
  FROM clean WINDOW w AS (PARTITION BY client_id ORDER BY asked_at)
),
s AS (
  SELECT *, sum(opens) OVER (PARTITION BY client_id ORDER BY asked_at, opens DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT client_id, min(asked_at) AS session_start, max(asked_at) AS session_end,
       count(*)::BIGINT AS queries, sum(blank)::BIGINT AS blank
FROM s GROUP BY client_id, sid
