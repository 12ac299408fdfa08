WITH g AS (
  SELECT raw_text, min(doc_id) AS group_id, count(*) AS group_size FROM lyric_files
  WHERE raw_text IS NOT NULL GROUP BY raw_text HAVING count(*) >= 2
)
SELECT l.doc_id, g.group_id, g.group_size::BIGINT AS group_size FROM lyric_files l JOIN g USING (raw_text)
