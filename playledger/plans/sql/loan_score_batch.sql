-- uses: scored_archive
SELECT id AS application_id, member_id, annual_inc::INT AS annual_inc, funded_amnt::INT AS funded_amnt,
       score::FLOAT AS data, 'success' AS status
FROM scored_archive
