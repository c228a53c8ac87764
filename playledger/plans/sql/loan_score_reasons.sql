-- uses: archive_fields as raw_loans, text_cleaned as cleaned, features_left_out as given, model_outputs
SELECT whole.id.application AS application_id, whole.output AS raw_score, part.id.left_out AS feature,
       whole.output - part.output AS effect
FROM model_outputs whole JOIN model_outputs part ON whole.id.application = part.id.application
WHERE whole.id.left_out = '' AND part.id.left_out <> ''
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY round(abs(effect), 12) DESC, feature) = 1
