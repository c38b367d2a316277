-- uses: impute_registration
SELECT year(registration) AS year, count(*) AS cnt, count(*) FILTER (lag < 0) AS edited_before,
       count(*) FILTER (year(first_edit) != year(registration)) AS other_year,
       quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.9) AS p90_lag
FROM (SELECT *, date_diff('second', registration, first_edit) AS lag FROM impute_registration)
WHERE lag IS NOT NULL
GROUP BY year
