-- uses: plays, newest_replies
WITH fresh AS (SELECT * FROM newest_replies WHERE endpoint = 'owned')
SELECT *, 'stored' AS source FROM plays ANTI JOIN fresh USING (steamid)
UNION ALL
SELECT steamid, (game ->> 'appid')::BIGINT, (game ->> 'playtime_forever')::BIGINT, 'fresh'
FROM (SELECT steamid, unnest(doc -> '$.response.games[*]') AS game FROM fresh)
WHERE (game ->> 'appid') IS NOT NULL
