-- uses: game_genres
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY sum(minutes) DESC, appid)::INT AS rank, appid, name,
       sum(minutes)::BIGINT AS recent_minutes, count(*) AS players
FROM (SELECT steamid, game.appid, max(game.playtime_2weeks) AS minutes
      FROM (SELECT steamid, unnest(games) AS game FROM recent_games WHERE total_count <> 0)
      GROUP BY ALL HAVING minutes > 0)
JOIN game_genres USING (appid)
GROUP BY genre, appid, name
QUALIFY rank <= 10
