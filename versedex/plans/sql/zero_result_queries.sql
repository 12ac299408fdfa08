WITH {{ANALYZED}}, {{KEYWORDS}},
vocab AS (SELECT DISTINCT token FROM postings),
hit AS (SELECT DISTINCT log_id FROM (SELECT log_id, unnest(keywords) AS token FROM clean) JOIN vocab USING (token))
SELECT log_id, client_id, user_input, asked_at FROM clean
WHERE len(keywords) > 0 AND log_id NOT IN (SELECT log_id FROM hit)
