WITH {{ANALYZED}}, {{KEYWORDS}},
df AS (SELECT token, count(*) AS df FROM postings GROUP BY token),
typed AS (
  SELECT DISTINCT log_id, lower(regexp_replace(keyword, '[[:punct:]]', '', 'g')) AS word
  FROM (SELECT log_id, unnest(keywords) AS keyword FROM clean)
),
unknown AS (
  SELECT word, count(*) AS queries FROM typed ANTI JOIN df ON token = word
  WHERE word <> '' AND NOT list_contains({{STOP_WORDS}}, word) GROUP BY word
)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY df DESC, token)::INTEGER AS rank, token, df, queries
FROM unknown JOIN df ON abs(length(word) - length(token)) <= 1 AND len(list_filter(
  range(1, greatest(length(word), length(token)) + 1), lambda i:
    word[:i - 1] || word[i + 1:] = token OR token[:i - 1] || token[i + 1:] = word
    OR (length(word) = length(token) AND word[:i - 1] || word[i + 1:] = token[:i - 1] || token[i + 1:])
    OR word[:i - 1] || word[i + 1:i + 1] || word[i:i] || word[i + 2:] = token)) > 0
QUALIFY rank <= 3
