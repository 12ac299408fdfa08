-- Distinct log rows with their keyword lists (first occurrence kept).
clean AS (
  SELECT log_id, client_id, user_input, max_results, collection_id, asked_at, logged_at,
         list_filter(pieces, lambda x, i: list_position(pieces, x) = i) AS keywords
  FROM (
    SELECT *, list_filter(list_transform(
             string_split_regex(coalesce(user_input, ''), '[ \t\n\x0B\f\r]+'),
             lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda x: x <> '') AS pieces
    FROM (SELECT DISTINCT * FROM search_log)
  )
)
