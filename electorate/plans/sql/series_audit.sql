-- uses: series_points, standings
WITH periods AS (
    SELECT moment AS starts, lead(moment) OVER (PARTITION BY user_id ORDER BY moment) AS ends
    FROM standings
    QUALIFY eligible
)
SELECT date, points, cnt AS published, count(starts) AS recomputed,
       cnt - count(starts) AS difference,
       (SELECT avg(cnt) FROM series_points earlier
        WHERE series = 'grtv' AND point.date - earlier.date BETWEEN 1 AND 7) AS prior_week_mean
FROM series_points point
LEFT JOIN periods ON starts <= date + TIME '05:42:00' AND date + TIME '05:42:00' < ends
WHERE series = 'grtv'
GROUP BY date, points, cnt
