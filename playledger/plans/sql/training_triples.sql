SELECT user_idx, game.appid AS game_id, game.playtime_forever AS playtime
FROM (SELECT steamid, unnest(games) AS game FROM recent_games WHERE total_count <> 0)
JOIN user_index ON user_id = steamid
WHERE game_id IS NOT NULL AND playtime > 0
