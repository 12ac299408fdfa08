WITH {{ANALYZED}},
n AS (SELECT count(*) AS n FROM analyzed),
d AS (SELECT token, count(*)::BIGINT AS df FROM postings GROUP BY token)
SELECT token, df, df / n.n::DOUBLE AS share FROM d, n WHERE 2 * df >= n.n
