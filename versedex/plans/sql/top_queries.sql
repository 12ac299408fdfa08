WITH {{KEYWORDS}},
q AS (SELECT array_to_string(list_sort(keywords), ' ') AS query_key, count(*) AS queries,
             count(DISTINCT client_id) AS clients FROM clean WHERE len(keywords) > 0 GROUP BY 1)
SELECT rank::INTEGER AS rank, query_key, queries::BIGINT AS queries, clients::BIGINT AS clients FROM (
  SELECT *, row_number() OVER (ORDER BY queries DESC, query_key) AS rank FROM q) WHERE rank <= 100
