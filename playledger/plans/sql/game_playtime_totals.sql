-- uses: plays
SELECT appid AS game_id, sum(playtime_forever)::BIGINT AS play_time, count(DISTINCT steamid) AS owners,
       count(DISTINCT steamid) FILTER (playtime_forever > 0) AS players
FROM plays
GROUP BY appid
