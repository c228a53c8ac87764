-- uses: ascii_messages as messages, message_fields as raw_loans, integer_cleaned as cleaned
-- uses: scorer_features as given, model_outputs
SELECT annual_inc, score::FLOAT AS data, funded_amnt, member_id, 'success' AS status
FROM cleaned JOIN model_outputs USING (id)
