-- uses: scorer_features
SELECT {'application': id, 'left_out': left_out} AS id, feature, value
FROM scorer_features,
     unnest(['', 'annual_inc', 'bc_open_to_buy', 'bc_util', 'funded_amnt', 'int_rate', 'loan_amnt',
             'total_il_high_credit_limit']) AS reasons(left_out)
WHERE feature <> left_out
