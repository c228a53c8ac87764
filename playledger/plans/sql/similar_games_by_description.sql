-- uses: current_catalog
WITH counts AS (
    SELECT appid, lower(word) AS term, count(*) AS occurrences
    FROM (SELECT appid, regexp_replace(doc ->> 'detailed_description', '<[^>]*>', ' ', 'g') AS text,
                 unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS word
          FROM current_catalog)
    GROUP BY ALL
), weights AS (
    SELECT *, occurrences * ln((SELECT count(DISTINCT appid) FROM counts) / count(*) OVER (PARTITION BY term)) AS weight
    FROM counts
), units AS (
    SELECT appid, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY appid)) AS weight
    FROM weights WHERE weight > 0
)
SELECT appid, row_number() OVER (PARTITION BY appid ORDER BY round(similarity, 9) DESC, other_appid)::INT AS rank,
       other_appid, similarity
FROM (SELECT a.appid, b.appid AS other_appid, sum(a.weight * b.weight) AS similarity
      FROM units a JOIN units b ON a.term = b.term AND a.appid <> b.appid GROUP BY ALL)
QUALIFY rank <= 10
