-- uses: sightings
SELECT shard, pages, coalesce(links, 0) AS links, coalesce(resolved, 0) AS resolved,
       coalesce(accounts, 0) AS accounts, coalesce(found_first, 0) AS found_first
FROM (SELECT shard, count(*) AS pages FROM member_pages GROUP BY shard)
LEFT JOIN (SELECT shard, count(*) AS links FROM extract_active_members GROUP BY shard) USING (shard)
LEFT JOIN (SELECT shard, count(*) AS resolved, count(DISTINCT user_id) AS accounts,
                  count(*) FILTER (place = first_place) AS found_first
           FROM (SELECT *, min(place) OVER (PARTITION BY user_id) AS first_place FROM sightings)
           GROUP BY shard) USING (shard)
