WITH {{ANALYZED}},
f AS (SELECT collection_id, count(*) AS files, sum(size_bytes) AS total_bytes FROM lyric_files GROUP BY 1),
d AS (SELECT collection_id, count(*) AS documents, sum(len(words)) AS tokens FROM analyzed GROUP BY 1),
v AS (SELECT collection_id, count(DISTINCT token) AS vocabulary
      FROM (SELECT collection_id, unnest(words) AS token FROM analyzed) GROUP BY 1)
SELECT c.collection_id, c.code,
       coalesce(f.files, 0)::BIGINT AS files, coalesce(d.documents, 0)::BIGINT AS documents,
       coalesce(d.tokens, 0)::BIGINT AS tokens, coalesce(v.vocabulary, 0)::BIGINT AS vocabulary,
       coalesce(f.total_bytes, 0)::BIGINT AS total_bytes
FROM collections c LEFT JOIN f USING (collection_id) LEFT JOIN d USING (collection_id)
LEFT JOIN v USING (collection_id)
