WITH p AS (
  SELECT query_text, doc_id, count(*) AS n, min(grade) AS lo, max(grade) AS hi
  FROM relevance_grades WHERE grade IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT query_text, count(*)::BIGINT AS pairs, sum(CASE WHEN lo <> hi THEN 1 ELSE 0 END)::BIGINT AS disagreeing,
       max(hi - lo)::INTEGER AS max_spread
FROM p GROUP BY query_text
