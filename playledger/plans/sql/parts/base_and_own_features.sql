-- uses: scorer_features, loan_frequency_encoding, loan_indicator_encoding
SELECT {'application': id, 'own': own} AS id, feature, value
FROM (SELECT id, false AS own, feature, value FROM scorer_features
      UNION ALL
      SELECT id, true, feature, value FROM scorer_features WHERE feature NOT IN ('dti', 'funded_amnt')
      UNION ALL
      SELECT id, true, feature,
             try_cast(regexp_extract(trim(replace(raw, '%', ''), ' '), '^[-+]?\d+(\.\d+)?$') AS DOUBLE)
      FROM raw_loans UNPIVOT INCLUDE NULLS (
          raw FOR feature IN (dti, funded_amnt, installment, revol_bal, revol_util, open_acc, delinq_2yrs))
      UNION ALL
      SELECT application_id, true, feature, value
      FROM loan_frequency_encoding UNPIVOT INCLUDE NULLS (
          value FOR feature IN (zip_code_freq, addr_state_freq, emp_title_freq))
      UNION ALL
      SELECT id, true, t.feature, (i.slot IS NOT NULL)::INT
      FROM cleaned
      JOIN feature_template t ON t.feature <> 'addr_state_freq' AND regexp_matches(
          t.feature, '^(home_ownership|purpose|addr_state|initial_list_status|last_credit_pull_d|application_type)_')
      LEFT JOIN loan_indicator_encoding i ON i.application_id = id AND i.feature = t.feature)
SEMI JOIN cleaned USING (id)
