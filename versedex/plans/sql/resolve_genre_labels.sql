WITH u AS (
  SELECT doc_id, lower(trim(genre)) AS genre, source, tagged_at FROM genre_tags
  WHERE lower(trim(genre)) IN ('folk', 'country', 'blues', 'gospel', 'rock', 'pop', 'ballad', 'lullaby')
    AND doc_id IN (SELECT doc_id FROM lyric_files)
),
d AS (SELECT doc_id, count(*) AS tags, max(CASE WHEN source = 'editor' THEN 1 ELSE 0 END) AS ed FROM u GROUP BY 1),
g AS (
  SELECT u.doc_id, u.genre, count(*) AS n, max(u.tagged_at) AS latest
  FROM u JOIN d USING (doc_id) WHERE d.ed = 0 OR u.source = 'editor' GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, latest DESC, genre) AS rk FROM g)
SELECT r.doc_id, r.genre, d.tags::BIGINT AS tags FROM r JOIN d USING (doc_id) WHERE rk = 1
