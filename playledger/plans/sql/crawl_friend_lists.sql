-- uses: usable_replies
SELECT fetch_id, pos::INT AS pos, steamid, friends[pos] ->> 'steamid' AS friend_id,
       (friends[pos] ->> 'friend_since')::BIGINT AS friend_since, friends[pos] ->> 'relationship' AS relationship
FROM (SELECT *, doc -> '$.friendslist.friends[*]' AS friends,
             unnest(generate_series(least(len(friends), 1), len(friends))) AS pos
      FROM usable_replies WHERE endpoint = 'friends')
