-- uses: usable_replies
SELECT fetch_id, unnest(from_json(coalesce(player, json_object('steamid', r.steamid)), '{
    "steamid": "VARCHAR", "personaname": "VARCHAR", "realname": "VARCHAR", "profileurl": "VARCHAR",
    "primaryclanid": "VARCHAR", "gameid": "VARCHAR", "gameextrainfo": "VARCHAR", "personastate": "BIGINT",
    "personastateflags": "BIGINT", "communityvisibilitystate": "BIGINT", "profilestate": "BIGINT",
    "loccountrycode": "VARCHAR", "locstatecode": "VARCHAR", "loccityid": "BIGINT", "timecreated": "BIGINT",
    "lastlogoff": "BIGINT", "avatar": "VARCHAR", "avatarmedium": "VARCHAR", "avatarfull": "VARCHAR"}'))
FROM api_responses r LEFT JOIN usable_replies USING (fetch_id)
WHERE r.endpoint = 'summary'
