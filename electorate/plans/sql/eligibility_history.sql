-- uses: daily_runs, daily_voters
SELECT date, count(user_id) AS cnt, 'grtv' AS series
FROM daily_runs LEFT JOIN daily_voters USING (date)
GROUP BY date
