SELECT doc_id, CASE WHEN strpos(raw_text, '''') > 0 THEN
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    raw_text, '(?i)\w+''ll', '', 'g'), '(?i)\w+''re', '', 'g'), '(?i)\w+''ve', '', 'g'),
    '(?i)\w+''s', '', 'g'), '(?i)i''m', '', 'g'), '(?i)\w+''t', '', 'g')
  ELSE raw_text END AS no_abbr
FROM lyric_files
