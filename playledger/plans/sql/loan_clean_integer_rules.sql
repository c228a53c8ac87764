-- uses: archive_fields as raw_loans, integer_cleaned
SELECT id AS application_id, member_id, bc_open_to_buy, total_il_high_credit_limit, dti, annual_inc, bc_util, int_rate,
       term, loan_amnt, fund_rate, funded_amnt
FROM integer_cleaned
