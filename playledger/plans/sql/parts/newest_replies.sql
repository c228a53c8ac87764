-- uses: usable_replies
SELECT *, count(*) OVER (PARTITION BY steamid, endpoint) AS visits
FROM usable_replies
QUALIFY row_number() OVER (PARTITION BY steamid, endpoint ORDER BY fetched_at DESC, fetch_id DESC) = 1
