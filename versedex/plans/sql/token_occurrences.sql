WITH {{ANALYZED}}
SELECT doc_id, (pos - 1)::INTEGER AS pos, words[pos] AS token
FROM (SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS pos FROM analyzed)
