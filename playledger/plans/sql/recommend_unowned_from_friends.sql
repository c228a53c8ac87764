-- uses: friendships, played
SELECT steamid, row_number() OVER (PARTITION BY steamid ORDER BY play_time DESC, appid)::INT AS rank, appid, play_time,
       friend_count
FROM (SELECT f.steamid, appid, sum(minutes)::BIGINT AS play_time, count(*) AS friend_count
      FROM friendships f JOIN played p ON p.steamid = friend_id GROUP BY ALL)
ANTI JOIN plays USING (steamid, appid)
QUALIFY rank <= 10
