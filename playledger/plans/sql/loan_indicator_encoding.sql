SELECT application_id, field, feature, slot
FROM (SELECT *, field || '_' || value AS feature
      FROM loan_applications UNPIVOT (value FOR field IN (
          term, home_ownership, purpose, addr_state, initial_list_status, last_credit_pull_d, application_type))
      WHERE value <> '')
LEFT JOIN feature_template USING (feature)
