-- uses: scored_messages
SELECT member_id, count(*) AS applications, sum(funded_amnt)::BIGINT AS funded_total,
       last(id ORDER BY moment, id) AS last_message_id, max(moment) AS last_at,
       last(score ORDER BY moment, id) AS last_score
FROM scored_messages
WHERE score IS NOT NULL
GROUP BY member_id
