-- The reply log, with the body as doc where it is one standard JSON object.
SELECT *,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i)nan|inf')
            THEN body END AS doc
FROM api_responses
