-- uses: friend_favourites, catalog
SELECT steamid, rank, appid AS steam_appid, name AS game_name, play_time
FROM friend_favourites JOIN catalog USING (appid)
