SELECT * FROM (SELECT steamid, unnest(games, recursive := true) FROM owned_games) WHERE appid IS NOT NULL
