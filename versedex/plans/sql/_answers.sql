-- The index, the query keys of the log, and the five best documents of each key.
df AS (SELECT token, count(*) AS df FROM postings GROUP BY token),
size AS (SELECT count(*) AS n FROM analyzed),
idx AS (
  SELECT doc_id, token, tf * ln((n + 1.0) / (df + 1.0)) AS tf_idf FROM postings JOIN df USING (token) CROSS JOIN size
),
asked AS (SELECT DISTINCT log_id, array_to_string(list_sort(keywords), ' ') AS query_key FROM clean WHERE len(keywords) > 0),
counts AS (SELECT query_key, count(*) AS queries FROM asked GROUP BY query_key),
terms AS (SELECT query_key, unnest(string_split(query_key, ' ')) AS token FROM counts),
answers AS (
  SELECT query_key, doc_id, row_number() OVER (PARTITION BY query_key ORDER BY score DESC, doc_id)::INTEGER AS rank
  FROM (SELECT query_key, doc_id, round(sum(tf_idf), 6) AS score FROM terms JOIN idx USING (token) GROUP BY ALL)
  QUALIFY rank <= 5
)
