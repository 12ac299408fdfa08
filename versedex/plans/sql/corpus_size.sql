WITH {{ANALYZED}}
SELECT count(*)::BIGINT AS n FROM analyzed
