-- uses: serving_publish_database
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rank)::INT AS position, * EXCLUDE (user_id)
FROM serving_publish_database
WHERE user_id IN (SELECT steamid FROM api_responses)
