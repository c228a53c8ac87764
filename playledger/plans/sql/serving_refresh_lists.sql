-- uses: serving_publish_database, current_plays
SELECT user_id, rank, c.name, appid AS steam_appid, appid IS DISTINCT FROM old.steam_appid AS changed
FROM (SELECT e.steamid AS user_id, appid,
             row_number() OVER (PARTITION BY e.steamid ORDER BY sum(playtime_forever) DESC NULLS LAST, appid) AS rank
      FROM edges e JOIN current_plays p ON p.steamid = friend_id
      GROUP BY e.steamid, appid
      QUALIFY rank <= 10)
JOIN current_catalog c USING (appid)
LEFT JOIN serving_publish_database old USING (user_id, rank)
