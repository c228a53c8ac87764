-- uses: archive_and_feed_fields as raw_loans, text_readings
WITH figures AS (
    SELECT id AS day, field, value
    FROM (SELECT * FROM text_readings WHERE COLUMNS(* EXCLUDE (id)) IS NOT NULL)
    UNPIVOT (value FOR field IN (annual_inc, bc_open_to_buy, bc_util, int_rate, loan_amnt))
), deciles AS (
    SELECT field, [ascending[ceil(tenth * len(ascending) / 10)::INT] FOR tenth IN range(1, 10)] AS edges
    FROM (SELECT field, list(value ORDER BY value) AS ascending FROM figures WHERE day IS NULL GROUP BY field)
), shares AS (
    SELECT day, field, bin, count(*) AS messages, (count(*) FILTER (own_bin = bin) + 1) / (count(*) + 10) AS share
    FROM (SELECT day, field, len([edge FOR edge IN edges IF edge < value]) AS own_bin, unnest(range(10)) AS bin
          FROM figures JOIN deciles USING (field))
    GROUP BY ALL
)
SELECT f.day, field, f.messages, sum((f.share - a.share) * ln(f.share / a.share)) AS psi
FROM shares f JOIN shares a USING (field, bin)
WHERE f.day IS NOT NULL AND a.day IS NULL
GROUP BY ALL
