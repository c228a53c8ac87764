-- uses: json_replies
SELECT steamid, endpoint, count(fetch_id) AS attempts, max(fetched_at) AS last_attempt_at,
       last(http_status ORDER BY fetched_at, fetch_id) AS last_status
FROM (SELECT steamid, unnest(['summary', 'owned', 'friends', 'recent']) AS endpoint
      FROM (SELECT steamid FROM api_responses UNION SELECT user_id FROM user_index))
LEFT JOIN json_replies USING (steamid, endpoint)
GROUP BY ALL
HAVING count(doc) = 0
