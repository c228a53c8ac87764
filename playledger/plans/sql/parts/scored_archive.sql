-- uses: archive_fields as raw_loans, text_cleaned as cleaned, scorer_features as given, model_outputs
SELECT cleaned.*, score, applied_at, grade, roi FROM cleaned JOIN model_outputs USING (id) JOIN raw_loans USING (id)
