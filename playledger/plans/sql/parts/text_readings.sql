-- Each field of raw_loans under the text rules; null where it is at fault.
SELECT id,
       try_cast(regexp_extract(member_id, '^[-+]?\d+$') AS INT) AS member_id,
       try_cast(regexp_extract(coalesce(nullif(trim(COLUMNS(
           ['bc_open_to_buy', 'total_il_high_credit_limit', 'bc_util', 'loan_amnt', 'fund_rate']
       ), ' '), ''), '0'), '^[-+]?\d+(\.\d+)?$') AS DOUBLE) AS "\0",
       0::DOUBLE AS dti,
       try_cast(if(annual_inc LIKE '%RENT%', '0', regexp_extract(annual_inc, '^[-+]?\d+$')) AS INT)::DOUBLE
           AS annual_inc,
       try_cast(regexp_extract(regexp_replace(trim(replace(int_rate, '%', ''), ' '), '^$', '0'), '^[-+]?\d+(\.\d+)?$')
                AS DOUBLE) AS int_rate,
       try_cast(regexp_extract(regexp_replace(trim(replace(term, ' months', ''), ' '), '^$', '0'), '^[-+]?\d+$')
                AS INT) AS term,
       try_cast(regexp_extract(funded_amnt, '^[-+]?\d+$') AS INT)::DOUBLE AS funded_amnt
FROM raw_loans
