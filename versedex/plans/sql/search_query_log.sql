WITH {{ANALYZED}}, {{KEYWORDS}},
n AS (SELECT count(*) AS n FROM analyzed),
d AS (SELECT token, count(*) AS df FROM postings GROUP BY token),
idx AS (
  SELECT p.doc_id, a.doc_name, a.doc_path, p.token, p.tf * ln((n.n + 1.0) / (d.df + 1.0)) AS tf_idf
  FROM postings p JOIN d USING (token) JOIN analyzed a USING (doc_id) CROSS JOIN n
),
q AS (
  SELECT log_id, coalesce(max_results, 5) AS k, unnest(keywords) AS token FROM clean
  WHERE len(keywords) > 0 AND coalesce(max_results, 5) > 0
),
m AS (
  SELECT q.log_id, q.k, i.doc_id, i.doc_name, i.doc_path, sum(i.tf_idf) AS doc_rank
  FROM q JOIN idx i USING (token) GROUP BY 1, 2, 3, 4, 5
),
r AS (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY doc_rank DESC, doc_id) AS rank FROM m)
SELECT log_id, rank::INTEGER AS rank, doc_id, doc_name, doc_path, doc_rank FROM r WHERE rank <= k
