-- uses: played
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY appid) AS players FROM played)
SELECT appid, row_number() OVER (PARTITION BY appid ORDER BY round(similarity, 9) DESC, other_appid)::INT AS rank,
       other_appid, shared, similarity
FROM (SELECT a.appid, b.appid AS other_appid, count(*) AS shared, shared / sqrt(a.players * b.players) AS similarity
      FROM sized a JOIN sized b ON a.steamid = b.steamid AND a.appid <> b.appid
      GROUP BY a.appid, b.appid, a.players, b.players
      HAVING shared >= 2)
QUALIFY rank <= 10
