-- uses: scored_archive
SELECT decile, count(*) AS loans, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       avg(roi) AS mean_roi, sqrt(avg((score - roi) ** 2)) AS rmse, count(*) FILTER (roi < 0) AS losses
FROM (SELECT *, (1 + 10 * (row_number() OVER (ORDER BY score, id) - 1) // count(*) OVER ())::INT AS decile
      FROM scored_archive WHERE isfinite(roi))
GROUP BY decile
