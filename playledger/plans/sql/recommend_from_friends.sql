-- uses: recommend_from_friends_all
SELECT game_name, play_time
FROM recommend_from_friends_all
WHERE steamid = (SELECT steamid FROM friend_lists GROUP BY steamid
                 ORDER BY sum(coalesce(len(friends), 0)) DESC, steamid LIMIT 1)
