WITH tags AS (
    SELECT *, sum(CASE WHEN tag LIKE '<div%' THEN 1 WHEN tag LIKE '</div%' THEN -1 ELSE 0 END)
                  OVER (PARTITION BY fetch_id ORDER BY n) AS depth
    FROM (SELECT fetch_id, shard, page_no, unnest(found) AS tag, generate_subscripts(found, 1) AS n
          FROM (SELECT *, regexp_extract_all(body, '<(?:/?div|a)\b[^>]*>') AS found FROM member_pages))
), members AS (
    SELECT *, lead(n, 3) OVER page AS frame, lead(depth, 3) OVER page AS frame_depth
    FROM tags
    WHERE tag NOT LIKE '<a%'
    WINDOW page AS (PARTITION BY fetch_id ORDER BY n)
    QUALIFY frame_depth = depth + 3 AND regexp_matches(tag, '\sclass="[^"]*(online|in-game)')
            AND regexp_matches(tag, '\sonclick="[^"]*top\.location\.href=''https://community\.example/id/\w+''')
), links AS (
    SELECT m.fetch_id, m.shard, m.page_no, m.n, arg_min(t.tag, t.n) AS link
    FROM members m
    JOIN tags t ON t.fetch_id = m.fetch_id AND t.n > m.frame AND (t.tag LIKE '<a%' OR t.depth < m.frame_depth)
    GROUP BY ALL
)
SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY n)::INT AS pos, shard, page_no,
       regexp_extract(link, '\shref="([^"]*)"', 1) AS profile_url
FROM links
WHERE regexp_matches(link, '\shref="')
