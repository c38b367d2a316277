-- uses: timed_revisions
SELECT year(arrived_at) AS year,
       CASE WHEN lateness = 0 THEN 'on_time' WHEN lateness < 86400 THEN 'under_1_day'
            WHEN lateness < 60 * 86400 THEN 'under_60_days'
            WHEN lateness < 365 * 86400 THEN 'under_365_days' ELSE '365_days_or_more' END AS band,
       count(*) AS cnt, max(lateness) AS max_lateness
FROM (SELECT max(edited_at) OVER (ORDER BY rev_id) AS arrived_at,
             date_diff('second', edited_at, arrived_at) AS lateness
      FROM timed_revisions)
GROUP BY ALL
