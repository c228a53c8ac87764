-- uses: scored_archive
SELECT coalesce(period, 'all') AS month, coalesce(letter, 'all') AS grade, count(*) AS loans,
       count(DISTINCT member_id) AS members, coalesce(sum(funded_amnt), 0)::BIGINT AS funded_total,
       coalesce(sum(funded_amnt * score), 0) AS expected_return,
       expected_return / nullif(funded_total, 0) AS expected_rate
FROM (SELECT *, coalesce(strftime(make_timestamp(epoch_us(applied_at)), '%Y-%m'), 'unknown') AS period,
             if(regexp_full_match(grade, '[A-G]'), grade, 'unknown') AS letter
      FROM scored_archive)
GROUP BY CUBE (period, letter)
