-- uses: recommend_unowned_from_friends
SELECT appid, players, coalesce(lists, 0) AS lists, coalesce(first_places, 0) AS first_places,
       coalesce(lists, 0) / players AS lists_per_player
FROM (SELECT appid, count(*) AS players FROM played GROUP BY appid)
LEFT JOIN (SELECT appid, count(*) AS lists, count(*) FILTER (rank = 1) AS first_places
           FROM recommend_unowned_from_friends GROUP BY appid) USING (appid)
