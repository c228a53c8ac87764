-- The catalog lines that are one standard JSON object.
SELECT line_no, doc, try_cast(doc ->> 'steam_appid' AS BIGINT) AS appid, doc ->> 'name' AS name,
       doc ->> 'header_image' AS header_image
FROM (SELECT line_no,
             CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{')
                       AND NOT regexp_matches(regexp_replace(line, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]')
                  THEN line END AS doc
      FROM game_details)
WHERE doc IS NOT NULL
