-- uses: friendships, newest_replies
WITH compared AS (
    SELECT * FROM newest_replies
    WHERE endpoint = 'friends' AND steamid IN (SELECT steamid FROM friend_lists WHERE friends IS NOT NULL)
), fresh AS (
    SELECT * FROM (SELECT steamid, unnest(doc ->> '$.friendslist.friends[*].steamid') AS friend_id FROM compared)
    WHERE friend_id <> steamid
)
SELECT steamid, friend_id, change, fetched_at AS seen_at
FROM (SELECT *, 'added' AS change FROM (FROM fresh EXCEPT FROM friendships)
      UNION ALL SELECT *, 'removed' FROM (FROM friendships EXCEPT FROM fresh))
JOIN compared USING (steamid)
