SELECT fetch_id, url, nullif(regexp_extract(body, '"steamid":"(\d+)"', 1), '') AS script_id,
       [regexp_extract(tag, '\sdata-economy-item="[^"]*?\d+/\d+/\d+/(\d+)', 1)
        FOR tag IN regexp_extract_all(body, '<div\s[^>]*>')
        IF regexp_matches(tag, '\sclass="\s*showcase_slot item_showcase_item\s*"')
           AND regexp_matches(tag, '\sdata-economy-item="[^"]*?\d+/\d+/\d+/\d+')][1] AS showcase_id
FROM profile_pages
WHERE script_id IS NOT NULL OR showcase_id IS NOT NULL
