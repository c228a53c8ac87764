-- uses: plays, catalog
SELECT appid, CASE WHEN variants IS NULL THEN 'missing' WHEN variants = 1 THEN 'repeated' ELSE 'conflicting' END
           AS problem,
       coalesce(lines, 0) AS entries, owners
FROM (SELECT appid, count(DISTINCT steamid) AS owners FROM plays GROUP BY appid)
LEFT JOIN (SELECT appid, count(*) AS lines, count(DISTINCT [name, header_image]) AS variants FROM catalog GROUP BY ALL)
    USING (appid)
WHERE entries <> 1
