-- uses: series_points, eligibility_history
WITH published AS (FROM series_points WHERE series = 'grtv')
SELECT date, coalesce(published.cnt, eligibility_history.cnt, 0) AS cnt,
       if(published.cnt IS NULL, 'recomputed', 'published') AS source
FROM (SELECT unnest(generate_series(min(date), DATE '2024-03-01', INTERVAL 1 DAY))::DATE AS date
      FROM published)
LEFT JOIN published USING (date)
LEFT JOIN eligibility_history USING (date)
