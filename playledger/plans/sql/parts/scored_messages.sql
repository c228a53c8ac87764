-- uses: distinct_messages as messages, message_fields as raw_loans, text_cleaned as cleaned
-- uses: scorer_features as given, model_outputs
SELECT id, sent_at, received_at, coalesce(sent_at, received_at) AS moment, cleaned.member_id,
       cleaned.annual_inc::INT AS annual_inc, cleaned.funded_amnt::INT AS funded_amnt, score
FROM raw_loans LEFT JOIN cleaned USING (id) LEFT JOIN model_outputs USING (id)
