-- uses: scored_messages
SELECT member_id, annual_inc, funded_amnt, score::FLOAT AS data, 'success' AS status
FROM scored_messages
WHERE score IS NOT NULL
