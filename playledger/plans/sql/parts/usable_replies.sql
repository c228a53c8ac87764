-- uses: json_replies
SELECT *, doc -> '$.response.players[0]' AS player
FROM json_replies
WHERE CASE endpoint
          WHEN 'summary' THEN json_type(doc, '$.response.players[0]') = 'OBJECT'
          WHEN 'owned' THEN json_type(doc, '$.response.game_count') LIKE '%BIGINT'
                            AND json_type(doc, '$.response.games') = 'ARRAY'
          WHEN 'friends' THEN json_type(doc, '$.friendslist.friends') = 'ARRAY'
          WHEN 'recent' THEN json_type(doc, '$.response.total_count') LIKE '%BIGINT'
      END
