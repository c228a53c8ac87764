-- uses: current_plays
SELECT appid, sum(coalesce(playtime_forever, 0))::BIGINT AS play_time,
       row_number() OVER (ORDER BY play_time DESC, appid) AS position
FROM current_plays
GROUP BY appid
