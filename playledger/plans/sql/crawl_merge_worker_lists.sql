-- uses: sightings
SELECT place AS user_idx, user_id, shard, place - min(place) OVER (PARTITION BY shard) AS shard_pos FROM sightings
