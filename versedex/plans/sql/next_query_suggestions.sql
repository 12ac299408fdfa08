WITH {{KEYWORDS}},
{{ANALYZED}},
o AS (
  SELECT log_id, client_id, asked_at, array_to_string(list_sort(keywords), ' ') AS key,
         CASE WHEN epoch_us(asked_at) - epoch_us(lag(asked_at) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS opens
  FROM clean WINDOW w AS (PARTITION BY client_id ORDER BY asked_at, log_id)
),
s AS (SELECT *, sum(opens) OVER (PARTITION BY client_id ORDER BY asked_at, log_id) AS sid FROM o),
steps AS (
  SELECT client_id, lag(key) OVER (PARTITION BY client_id, sid ORDER BY asked_at, log_id) AS query_key, key AS next_query
  FROM s WHERE key <> ''
),
answered AS (
  SELECT DISTINCT next_query FROM (SELECT DISTINCT next_query, unnest(string_split(next_query, ' ')) AS token FROM steps)
  WHERE token IN (SELECT token FROM postings)
),
counts AS (
  SELECT query_key, next_query, count(DISTINCT client_id) AS clients
  FROM steps WHERE query_key <> next_query AND next_query IN (SELECT next_query FROM answered) GROUP BY ALL
)
SELECT query_key, rank::INTEGER AS rank, next_query, clients::BIGINT AS clients FROM (
  SELECT *, row_number() OVER (PARTITION BY query_key ORDER BY clients DESC, next_query) AS rank FROM counts) WHERE rank <= 5
