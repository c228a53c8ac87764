SELECT 'members' AS endpoint, page::VARCHAR AS request_key, 'https://community.example/members?p=' || page AS url
FROM generate_series(1, 400) AS pages(page)
UNION
SELECT endpoint, user_id,
       'https://api.example/' || endpoint || if(endpoint = 'summary', '?steamids=', '?steamid=') || user_id
FROM (SELECT user_id, unnest(['summary', 'owned', 'friends', 'recent']) AS endpoint FROM user_index)
