-- uses: played, newest_replies
SELECT country, row_number() OVER (PARTITION BY country ORDER BY sum(minutes) DESC, appid)::INT AS rank, appid,
       sum(minutes)::BIGINT AS play_time, count(*) AS players
FROM (SELECT p.*, coalesce(nullif(player ->> 'loccountrycode', ''), 'unknown') AS country
      FROM played p LEFT JOIN newest_replies r ON r.steamid = p.steamid AND endpoint = 'summary')
GROUP BY country, appid
QUALIFY rank <= 10
