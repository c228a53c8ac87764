-- uses: played
SELECT appid, row_number() OVER (ORDER BY sum(minutes) DESC, appid) AS position FROM played GROUP BY appid
