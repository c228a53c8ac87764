-- uses: friendships
SELECT friend_id, count(*) AS referrers, count(*) FILTER (NOT served) AS stranded,
       row_number() OVER (ORDER BY count(*) DESC, friend_id) AS priority
FROM (SELECT *, bool_or(crawled) OVER (PARTITION BY steamid) AS served
      FROM (SELECT *, friend_id IN (SELECT steamid FROM owned_games) AS crawled FROM friendships))
WHERE NOT crawled
GROUP BY friend_id
