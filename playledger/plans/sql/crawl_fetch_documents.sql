SELECT steamid, endpoint, http_status, if(http_status IS NULL, NULL, body) AS body, http_status IS NULL AS failed,
       if(failed, 'ConnectionError: no answer was recorded', NULL) AS error
FROM api_responses
QUALIFY row_number() OVER (PARTITION BY steamid, endpoint ORDER BY fetched_at, fetch_id) = 1
