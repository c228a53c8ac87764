SELECT field, count(*) - count(value) AS nulls, count(*) FILTER (value = '') AS empties,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length,
       count(number) AS numeric_values, min(number) AS min_value, max(number) AS max_value
FROM (SELECT *, try_cast(regexp_extract(trim(replace(value, '%', ''), ' '), '^[-+]?\d+(\.\d+)?$') AS DOUBLE) AS number
      FROM loan_applications
      UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (application_id, applied_at, roi)))))
GROUP BY field
