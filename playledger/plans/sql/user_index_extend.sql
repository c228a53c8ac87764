SELECT user_id, min(user_idx) AS user_idx, false AS is_new FROM user_index GROUP BY user_id
UNION ALL
SELECT steamid,
       (SELECT coalesce(max(user_idx), -1) FROM user_index) + row_number() OVER (ORDER BY min(fetched_at), steamid),
       true
FROM api_responses ANTI JOIN user_index ON user_id = steamid
GROUP BY steamid
