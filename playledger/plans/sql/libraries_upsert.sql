-- uses: current_plays
SELECT steamid, appid, max(playtime_forever) AS playtime_forever, source FROM current_plays GROUP BY ALL
