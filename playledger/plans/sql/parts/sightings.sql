-- uses: extract_active_members
SELECT shard, user_id, row_number() OVER (ORDER BY shard, page_no, fetch_id, pos) - 1 AS place
FROM extract_active_members
JOIN (SELECT url AS profile_url, regexp_extract(body, '"steamid":"([0-9]+)"', 1) AS user_id
      FROM profile_pages
      WHERE user_id <> ''
      QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1) USING (profile_url)
