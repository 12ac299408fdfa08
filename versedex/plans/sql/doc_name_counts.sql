SELECT doc_name, count(*)::BIGINT AS files, array_to_string(list_sort(list(doc_path)), '|') AS paths
FROM lyric_files GROUP BY doc_name HAVING count(*) >= 2
