WITH {{ANALYZED}}
SELECT (SELECT count(*) FROM lyric_files)::BIGINT AS files,
       (SELECT count(*) FROM analyzed)::BIGINT AS documents,
       (SELECT count(*) FROM analyzed WHERE len(words) > 0)::BIGINT AS with_postings,
       (SELECT coalesce(sum(len(raw_words)), 0) FROM analyzed)::BIGINT AS tokens_before,
       (SELECT coalesce(sum(len(words)), 0) FROM analyzed)::BIGINT AS tokens_after,
       (SELECT count(*) FROM postings)::BIGINT AS postings,
       (SELECT count(DISTINCT token) FROM postings)::BIGINT AS vocabulary
