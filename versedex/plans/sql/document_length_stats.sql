WITH {{ANALYZED}}
SELECT l.doc_id, length(l.raw_text)::BIGINT AS n_chars,
       coalesce(len(a.raw_words), 0)::BIGINT AS n_raw,
       coalesce(len(a.words), 0)::BIGINT AS n_words,
       coalesce(len(list_distinct(a.words)), 0)::BIGINT AS n_distinct
FROM lyric_files l LEFT JOIN analyzed a USING (doc_id)
