SELECT 'lyric_files.collection_id' AS source, collection_id AS bad_value, count(*)::BIGINT AS row_count
FROM lyric_files WHERE collection_id IS NOT NULL
  AND collection_id NOT IN (SELECT collection_id FROM collections) GROUP BY 2
UNION ALL
SELECT 'file_changes.collection_id', collection_id, count(*) FROM file_changes WHERE collection_id IS NOT NULL
  AND collection_id NOT IN (SELECT collection_id FROM collections) GROUP BY 2
UNION ALL
SELECT 'search_log.collection_id', collection_id, count(*) FROM search_log WHERE collection_id IS NOT NULL
  AND collection_id NOT IN (SELECT collection_id FROM collections) GROUP BY 2
UNION ALL
SELECT 'relevance_grades.doc_id', doc_id, count(*) FROM relevance_grades
  WHERE doc_id NOT IN (SELECT doc_id FROM lyric_files) GROUP BY 2
UNION ALL
SELECT 'genre_tags.doc_id', doc_id, count(*) FROM genre_tags
  WHERE doc_id NOT IN (SELECT doc_id FROM lyric_files) GROUP BY 2
