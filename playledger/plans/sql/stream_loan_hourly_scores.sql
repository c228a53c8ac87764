-- uses: scored_messages
SELECT to_timestamp(floor(epoch(moment) / 3600) * 3600) AS hour_start, count(*) AS messages,
       count(*) - count(score) AS rejected, count(*) FILTER (received_at > sent_at + INTERVAL 10 MINUTES) AS late,
       coalesce(sum(funded_amnt), 0)::BIGINT AS funded_total, avg(score) AS mean_score
FROM scored_messages
GROUP BY ALL
