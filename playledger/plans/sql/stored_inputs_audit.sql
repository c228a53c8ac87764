WITH lists AS (
    SELECT 'owned_games' AS source, steamid, to_json(o) AS content, game_count AS reported,
           [game.appid::VARCHAR FOR game IN games] AS ids FROM owned_games o
    UNION ALL SELECT 'friend_lists', steamid, to_json(f), NULL, [one.steamid FOR one IN friends] FROM friend_lists f
    UNION ALL
    SELECT 'recent_games', steamid, to_json(r), total_count, [game.appid::VARCHAR FOR game IN games] FROM recent_games r
)
SELECT source, count(*) AS row_count, count(DISTINCT steamid) AS accounts,
       count(*) - count(DISTINCT content) AS repeated_rows,
       count(DISTINCT steamid) FILTER (versions > 1) AS conflicting_accounts,
       count(DISTINCT steamid) FILTER (steamid NOT IN (SELECT user_id FROM user_index)) AS unindexed_accounts,
       count(*) FILTER (ids IS NULL) AS null_lists, count(*) FILTER (len(ids) = 0) AS empty_lists,
       count(*) FILTER (len(ids) <> reported) AS wrong_counts,
       coalesce(sum(len(ids) - list_count(ids)), 0)::BIGINT AS null_ids,
       coalesce(sum(list_count(ids) - len(list_distinct(ids))), 0)::BIGINT AS repeated_ids
FROM (SELECT *, count(DISTINCT content) OVER (PARTITION BY source, steamid) AS versions FROM lists)
GROUP BY source
