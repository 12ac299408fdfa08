-- Analyzer over lyric_files: kept documents with raw tokens and words.
analyzed AS (
  SELECT doc_id, doc_name, doc_path, collection_id, raw_words,
         list_filter(raw_words, lambda x: NOT list_contains({{STOP_WORDS}}, lower(x))) AS words
  FROM (
    SELECT doc_id, doc_name, doc_path, collection_id,
           list_filter(string_split_regex(lower(regexp_replace(
             CASE WHEN strpos(coalesce(raw_text, ''), '''') > 0 THEN
               regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
                 raw_text, '(?i)\w+''ll', '', 'g'), '(?i)\w+''re', '', 'g'), '(?i)\w+''ve', '', 'g'),
                 '(?i)\w+''s', '', 'g'), '(?i)i''m', '', 'g'), '(?i)\w+''t', '', 'g')
             ELSE coalesce(raw_text, '') END,
             '[[:punct:]]', '', 'g')), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS raw_words
    FROM lyric_files
  ) WHERE len(raw_words) > 0
),
postings AS (
  SELECT doc_id, token, count(*)::BIGINT AS tf
  FROM (SELECT doc_id, unnest(words) AS token FROM analyzed)
  GROUP BY doc_id, token
)
