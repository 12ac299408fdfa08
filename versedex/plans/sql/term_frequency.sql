WITH {{ANALYZED}}
SELECT doc_id, token, tf FROM postings
