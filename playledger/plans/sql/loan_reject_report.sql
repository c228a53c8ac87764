-- uses: archive_fields as raw_loans, integer_readings, text_readings
WITH faults AS (
    SELECT rules, field, to_json(raw_loans) ->> field AS raw, count(*) OVER (PARTITION BY rules, id) = 1 AS alone
    FROM (FROM (SELECT 'integer' AS rules, * FROM integer_readings
                UNION ALL BY NAME SELECT 'text' AS rules, * FROM text_readings)
          UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (rules, id)))))
    JOIN raw_loans USING (id)
    WHERE value IS NULL
)
SELECT rules, field, count(*) AS faults, count(*) FILTER (alone) AS sole_faults,
       first(raw ORDER BY times DESC, raw) AS top_value
FROM (SELECT *, count(raw) OVER (PARTITION BY rules, field, raw) AS times FROM faults)
GROUP BY ALL
