-- uses: daily_voters
WITH yearly AS (
    SELECT year(date) AS year, min(year(date)) OVER (PARTITION BY user_id) AS entry_year, user_id
    FROM daily_voters WHERE month(date) = 3 AND day(date) = 1
)
SELECT entry_year, year, entered, count(user_id) AS retained, count(user_id) / entered AS share
FROM (SELECT entry_year, count(DISTINCT user_id) AS entered,
             unnest(generate_series(entry_year, 2024)) AS year
      FROM yearly GROUP BY entry_year)
LEFT JOIN yearly USING (entry_year, year)
GROUP BY entry_year, year, entered
