WITH {{ANALYZED}},
n AS (SELECT count(*) AS n FROM analyzed),
d AS (SELECT token, count(*) AS df FROM postings GROUP BY token),
w AS (
  SELECT a.collection_id, p.token, sum(p.tf * ln((n.n + 1.0) / (d.df + 1.0))) AS weight
  FROM postings p JOIN d USING (token) JOIN analyzed a USING (doc_id) CROSS JOIN n
  GROUP BY 1, 2
)
SELECT collection_id, rank::INTEGER AS rank, token, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY collection_id ORDER BY weight DESC, token) AS rank FROM w
) WHERE rank <= 20
