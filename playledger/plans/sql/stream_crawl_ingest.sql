-- uses: newest_replies
SELECT steamid, endpoint, fetch_id, fetched_at, body, visits FROM newest_replies
