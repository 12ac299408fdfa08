SELECT DISTINCT change_id, doc_path, collection_id, op, raw_text, size_bytes, modified_at, received_at
FROM file_changes
