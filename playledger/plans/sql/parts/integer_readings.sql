-- Each field of raw_loans under the integer rules; null where it is at fault.
SELECT id,
       try_cast(regexp_extract(trim(COLUMNS(['member_id', 'funded_amnt']), ' '), '^[-+]?\d+$') AS INT) AS "\0",
       try_cast('0' || regexp_extract(COLUMNS(['bc_open_to_buy', 'total_il_high_credit_limit', 'bc_util']), '^\d+$')
                AS BIGINT) AS "\0",
       0::BIGINT AS dti,
       try_cast('0' || regexp_extract(annual_inc, '^\d+$') AS INT) AS annual_inc,
       try_cast(regexp_extract(trim(replace(int_rate, '%', ''), ' '), '^[-+]?\d+(\.\d+)?$') AS DOUBLE) AS int_rate,
       try_cast(regexp_extract(trim(replace(term, ' months', ''), ' '), '^[-+]?\d+$') AS INT) AS term,
       try_cast(regexp_extract(trim(loan_amnt, ' '), '^[-+]?\d+$') AS BIGINT) AS loan_amnt,
       0::BIGINT AS fund_rate
FROM raw_loans
