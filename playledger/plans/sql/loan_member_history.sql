-- uses: archive_fields as raw_loans, text_cleaned
SELECT id AS application_id, member_id, count(*) OVER earlier AS prior_count,
       coalesce(sum(funded_amnt) OVER earlier, 0)::BIGINT AS prior_funded,
       count(*) OVER earlier - count(*) OVER long_before AS prior_30d,
       coalesce(last(terms) OVER earlier = terms, false) AS is_repeat
FROM (SELECT *, [loan_amnt, funded_amnt, term, int_rate, annual_inc] AS terms FROM text_cleaned)
JOIN (SELECT id, epoch_us(applied_at) AS micros FROM raw_loans WHERE applied_at IS NOT NULL) USING (id)
WINDOW earlier AS (PARTITION BY member_id ORDER BY micros, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       long_before AS (PARTITION BY member_id ORDER BY micros
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 720 * 3600000000 + 1 PRECEDING)
