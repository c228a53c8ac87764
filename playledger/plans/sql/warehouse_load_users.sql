-- uses: newest_replies
SELECT steamid, player ->> 'personaname' AS name, player ->> 'realname' AS real_name,
       player ->> 'loccountrycode' AS location, player ->> 'timecreated' AS since,
       regexp_extract_all(player ->> 'profileurl', '/id/([^/]*)', 1)[1] AS custom_url
FROM newest_replies
WHERE endpoint = 'summary'
