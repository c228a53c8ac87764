-- uses: sightings
SELECT row_number() OVER (ORDER BY min(place)) - 1 AS user_idx, user_id, count(*) AS sightings
FROM sightings
GROUP BY user_id
