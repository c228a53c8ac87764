-- uses: archive_fields as raw_loans, text_cleaned as cleaned, base_and_own_features as given, model_outputs
SELECT id.application AS application_id, max(score) FILTER (NOT id.own) AS base_score,
       max(score) FILTER (id.own) AS full_score
FROM model_outputs
GROUP BY ALL
