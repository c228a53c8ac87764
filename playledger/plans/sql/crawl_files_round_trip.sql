SELECT source, steamid, count(*) AS row_count, count(*) FILTER (figures IS NULL) AS null_lists,
       count(*) FILTER (len(figures) = 0) AS empty_lists, coalesce(sum(len(figures)), 0)::BIGINT AS elements,
       sum(list_sum(figures))::BIGINT AS total
FROM (SELECT 'owned_games' AS source, steamid, [game.playtime_forever FOR game IN games] AS figures FROM owned_games
      UNION ALL SELECT 'friend_lists', steamid, [friend.friend_since FOR friend IN friends] FROM friend_lists
      UNION ALL SELECT 'recent_games', steamid, [game.playtime_forever FOR game IN games] FROM recent_games)
GROUP BY ALL
