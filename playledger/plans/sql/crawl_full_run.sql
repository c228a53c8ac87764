-- uses: crawl_discover_users, usable_replies
WITH last_calls AS (
    SELECT fetch_id FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY steamid, endpoint ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT user_idx, user_id,
       max(player ->> 'personaname') FILTER (endpoint = 'summary') AS personaname,
       max((doc ->> '$.response.game_count')::BIGINT) FILTER (endpoint = 'owned') AS game_count,
       max(json_array_length(doc, '$.friendslist.friends')::BIGINT) FILTER (endpoint = 'friends') AS friend_count,
       max((doc ->> '$.response.total_count')::BIGINT) FILTER (endpoint = 'recent') AS recent_count
FROM crawl_discover_users LEFT JOIN (FROM usable_replies SEMI JOIN last_calls USING (fetch_id)) ON steamid = user_id
GROUP BY ALL
