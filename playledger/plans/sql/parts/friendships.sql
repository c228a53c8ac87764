-- uses: edges
SELECT DISTINCT * FROM edges WHERE steamid <> friend_id
