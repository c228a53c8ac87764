-- uses: game_genres, played
WITH keywords AS (
    SELECT *, count(*) OVER (PARTITION BY appid) AS size
    FROM (SELECT appid, 'genre ' || genre AS keyword FROM game_genres
          UNION ALL
          SELECT appid, 'developer ' || unnest(list_distinct(doc ->> '$.developers[*]')) FROM current_catalog)
), profiles AS (
    SELECT steamid, keyword, count(*) AS weight, sum(count(*) * count(*)) OVER (PARTITION BY steamid) AS squares
    FROM played JOIN keywords USING (appid) GROUP BY steamid, keyword
)
SELECT steamid, row_number() OVER (PARTITION BY steamid ORDER BY round(score, 9) DESC, appid)::INT AS rank, appid, score
FROM (SELECT steamid, appid, sum(weight) / sqrt(squares * size) AS score
      FROM profiles JOIN keywords USING (keyword) GROUP BY steamid, appid, squares, size)
ANTI JOIN plays USING (steamid, appid)
QUALIFY rank <= 10
