-- The ten features that are set for each row of cleaned, one per row.
UNPIVOT (SELECT id, bc_open_to_buy::DOUBLE AS bc_open_to_buy, total_il_high_credit_limit, dti, annual_inc, bc_util,
                loan_amnt, int_rate / 100 AS int_rate, fund_rate / 100 * loan_amnt AS funded_amnt,
                (term = 36)::INT AS "term_ 36 months", (term <> 36)::INT AS "term_ 60 months"
         FROM cleaned)
ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE value
