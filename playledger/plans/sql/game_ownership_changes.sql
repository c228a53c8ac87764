-- uses: current_plays
WITH compared AS (
    SELECT steamid FROM newest_replies
    WHERE endpoint = 'owned' AND steamid IN (SELECT steamid FROM owned_games WHERE games IS NOT NULL)
), earlier AS (
    SELECT steamid, appid, max(greatest(playtime_forever, 0)) AS old_minutes
    FROM plays SEMI JOIN compared USING (steamid) GROUP BY ALL
), later AS (
    SELECT steamid, appid, max(greatest(playtime_forever, 0)) AS new_minutes
    FROM current_plays SEMI JOIN compared USING (steamid) GROUP BY ALL
)
SELECT appid, count(*) FILTER (old_minutes IS NULL) AS gained, count(*) FILTER (new_minutes IS NULL) AS lost,
       count(old_minutes + new_minutes) AS kept,
       sum(greatest(new_minutes - coalesce(old_minutes, 0), 0))::BIGINT AS minutes_added
FROM earlier FULL JOIN later USING (steamid, appid)
GROUP BY appid
