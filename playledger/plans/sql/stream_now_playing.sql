-- uses: usable_replies
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT steamid) DESC, gameid)::INT AS rank, gameid,
       count(DISTINCT steamid) AS players, count(*) AS sightings
FROM (SELECT steamid, player ->> 'gameid' AS gameid,
             to_timestamp((floor(epoch(fetched_at) / 21600) - unnest(range(4))) * 21600) AS window_start
      FROM usable_replies WHERE endpoint = 'summary')
WHERE gameid <> ''
GROUP BY window_start, gameid
QUALIFY rank <= 10
