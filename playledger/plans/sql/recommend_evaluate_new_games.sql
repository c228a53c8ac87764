-- uses: recommend_unowned_from_friends, global_order, current_plays
WITH acquired AS (
    SELECT DISTINCT steamid, appid FROM current_plays ANTI JOIN plays USING (steamid, appid)
    WHERE steamid IN (SELECT steamid FROM plays)
), accounts AS (
    SELECT DISTINCT steamid FROM acquired
), lists AS (
    SELECT 'friends' AS method, steamid, appid, rank FROM recommend_unowned_from_friends
    UNION ALL
    SELECT 'popular', steamid, appid, row_number() OVER (PARTITION BY steamid ORDER BY position)
    FROM (SELECT * FROM accounts, global_order) ANTI JOIN plays USING (steamid, appid)
), first_hits AS (
    SELECT method, min(rank) AS rank FROM lists JOIN acquired USING (steamid, appid) GROUP BY method, steamid
)
SELECT m.method, k, (SELECT count(*) FROM accounts) AS users, count(rank) AS hits,
       count(rank) / nullif((SELECT count(*) FROM accounts), 0) AS hit_rate,
       coalesce(sum(1 / rank), 0) / nullif((SELECT count(*) FROM accounts), 0) AS mrr
FROM (SELECT method, unnest([1, 5, 10]) AS k FROM (VALUES ('friends'), ('popular')) AS methods(method)) m
LEFT JOIN first_hits h ON h.method = m.method AND rank <= k
GROUP BY m.method, k
