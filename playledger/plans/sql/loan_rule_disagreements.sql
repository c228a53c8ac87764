-- uses: archive_fields as raw_loans, cleaned_both_ways as cleaned, scorer_features as given, model_outputs
SELECT application_id,
       CASE WHEN text_score IS NULL THEN 'integer_only' WHEN integer_score IS NULL THEN 'text_only' ELSE 'score' END
           AS kind,
       integer_score, text_score
FROM (SELECT id.application AS application_id, max(score) FILTER (id.rules = 'integer') AS integer_score,
             max(score) FILTER (id.rules = 'text') AS text_score
      FROM model_outputs GROUP BY ALL)
WHERE integer_score IS DISTINCT FROM text_score
