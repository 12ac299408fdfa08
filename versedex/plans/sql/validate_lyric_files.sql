WITH t AS (
  SELECT doc_id, doc_path, raw_text, size_bytes,
         len(list_filter(string_split_regex(lower(regexp_replace(
           CASE WHEN strpos(coalesce(raw_text, ''), '''') > 0 THEN
             regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
               raw_text, '(?i)\w+''ll', '', 'g'), '(?i)\w+''re', '', 'g'), '(?i)\w+''ve', '', 'g'),
               '(?i)\w+''s', '', 'g'), '(?i)i''m', '', 'g'), '(?i)\w+''t', '', 'g')
           ELSE coalesce(raw_text, '') END,
           '[[:punct:]]', '', 'g')), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS n_raw
  FROM lyric_files
)
SELECT doc_id, doc_path, CASE
    WHEN raw_text IS NULL THEN 'unreadable'
    WHEN n_raw = 0 THEN 'no_tokens'
    ELSE 'size_mismatch' END AS reason
FROM t
WHERE raw_text IS NULL OR n_raw = 0 OR (size_bytes IS NOT NULL AND size_bytes <> octet_length(encode(raw_text)))
