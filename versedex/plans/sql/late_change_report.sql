SELECT DISTINCT change_id, doc_path, op,
       (epoch_us(received_at) - epoch_us(modified_at)) / 1e6 AS delay_seconds
FROM file_changes
WHERE (epoch_us(received_at) - epoch_us(modified_at)) / 1e6 > 3600
