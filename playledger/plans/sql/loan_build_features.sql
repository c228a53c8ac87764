-- uses: archive_fields as raw_loans, text_cleaned as cleaned, scorer_features
SELECT id AS application_id, list(coalesce(value, if(isnan(default_value), NULL, default_value)) ORDER BY slot) AS features
FROM (SELECT id, feature_template.* FROM cleaned, feature_template) LEFT JOIN scorer_features USING (id, feature)
GROUP BY id
