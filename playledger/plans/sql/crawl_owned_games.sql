-- uses: usable_replies
SELECT fetch_id, pos::INT AS pos, steamid, (doc ->> '$.response.game_count')::BIGINT AS game_count,
       (games[pos] ->> 'appid')::BIGINT AS appid, (games[pos] ->> 'playtime_forever')::BIGINT AS playtime_forever
FROM (SELECT *, doc -> '$.response.games[*]' AS games, unnest(generate_series(least(len(games), 1), len(games))) AS pos
      FROM usable_replies WHERE endpoint = 'owned')
