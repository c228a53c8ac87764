-- uses: plays
SELECT steamid, appid, max(playtime_forever) AS minutes FROM plays WHERE playtime_forever > 0 GROUP BY ALL
