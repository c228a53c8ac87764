-- uses: plays, catalog
SELECT name, rank, appid AS steam_appid, header_image
FROM (SELECT appid, sum(playtime_forever)::BIGINT AS rank
      FROM plays GROUP BY appid ORDER BY rank DESC NULLS LAST, appid LIMIT 10)
JOIN catalog USING (appid)
