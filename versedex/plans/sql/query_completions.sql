WITH {{ANALYZED}}, {{KEYWORDS}},
typed AS (
  SELECT array_to_string(keywords, ' ') AS completion, count(DISTINCT client_id) AS clients FROM clean
  WHERE list_has_any(keywords, (SELECT list(DISTINCT token) FROM postings)) GROUP BY ALL
),
starts AS (
  SELECT completion[1:n] AS prefix, completion, clients
  FROM (SELECT *, unnest(range(1, length(completion))) AS n FROM typed)
)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY clients DESC, completion)::INTEGER AS rank, completion, clients
FROM starts QUALIFY rank <= 5
