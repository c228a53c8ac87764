-- uses: json_replies
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS day, endpoint, count(*) AS calls,
       count(DISTINCT steamid) AS accounts, count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND doc IS NULL) AS bad_bodies,
       count(doc) FILTER (http_status = 200) AS good,
       count(*) FILTER (fetched_at + INTERVAL 1 HOUR < logged_up_to) AS late
FROM (SELECT *, max(fetched_at) OVER (PARTITION BY steamid ORDER BY fetch_id) AS logged_up_to FROM json_replies)
GROUP BY ALL
