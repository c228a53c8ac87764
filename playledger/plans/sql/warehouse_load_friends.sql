-- uses: edges, newest_replies
SELECT DISTINCT e.steamid, friend_id, player ->> 'profileurl' AS url, player ->> 'personaname' AS name
FROM edges e LEFT JOIN newest_replies r ON r.steamid = friend_id AND endpoint = 'summary'
