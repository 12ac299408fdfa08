WITH {{ANALYZED}}
SELECT token, count(*)::BIGINT AS df FROM postings GROUP BY token
