SELECT steamid, friend.steamid AS friend_id
FROM (SELECT steamid, unnest(friends) AS friend FROM friend_lists)
WHERE friend.steamid IS NOT NULL
