-- uses: usable_replies
WITH visits AS (
    SELECT steamid, fetched_at, fetch_id, player ->> 'personaname' AS personaname,
           player ->> 'loccountrycode' AS loccountrycode,
           row_number() OVER (PARTITION BY steamid ORDER BY fetched_at, fetch_id)
           - row_number() OVER (PARTITION BY steamid, personaname, loccountrycode ORDER BY fetched_at, fetch_id) AS run
    FROM usable_replies WHERE endpoint = 'summary'
)
SELECT steamid, row_number() OVER account::INT AS version, personaname, loccountrycode, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER account AS valid_to, count(*) AS visits
FROM visits
GROUP BY steamid, personaname, loccountrycode, run
WINDOW account AS (PARTITION BY steamid ORDER BY min((fetched_at, fetch_id)))
