-- uses: edges, plays
SELECT e.steamid, appid, sum(playtime_forever)::BIGINT AS play_time,
       row_number() OVER (PARTITION BY e.steamid ORDER BY sum(playtime_forever) DESC NULLS LAST, appid) AS rank
FROM edges e JOIN plays p ON p.steamid = e.friend_id
GROUP BY e.steamid, appid
QUALIFY rank <= 10
