-- uses: similar_games_by_players
SELECT steamid, row_number() OVER (PARTITION BY steamid ORDER BY round(score, 9) DESC, appid)::INT AS rank, appid,
       score, votes
FROM (SELECT steamid, other_appid AS appid, sum(similarity) AS score, count(*) AS votes
      FROM played JOIN similar_games_by_players USING (appid) GROUP BY steamid, other_appid)
ANTI JOIN plays USING (steamid, appid)
QUALIFY rank <= 10
