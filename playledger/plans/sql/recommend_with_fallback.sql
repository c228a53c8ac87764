-- uses: recommend_unowned_from_friends, global_order
SELECT steamid AS user_id,
       row_number() OVER (PARTITION BY steamid ORDER BY picks.rank NULLS LAST, position)::INT AS rank, appid,
       if(picks.rank IS NULL, 'popular', 'friends') AS source
FROM (SELECT * FROM (SELECT DISTINCT user_id AS steamid FROM user_index), global_order)
ANTI JOIN plays USING (steamid, appid)
LEFT JOIN recommend_unowned_from_friends picks USING (steamid, appid)
QUALIFY row_number() OVER (PARTITION BY steamid ORDER BY picks.rank NULLS LAST, position) <= 10
