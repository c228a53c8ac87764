-- uses: current_catalog
SELECT appid, name, unnest(list_distinct(doc ->> '$.genres[*].description')) AS genre FROM current_catalog
