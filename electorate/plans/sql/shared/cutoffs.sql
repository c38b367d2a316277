-- uses: daily_runs
SELECT date, as_of,
       as_of - INTERVAL 365 DAY AS recent_fixed,
       as_of - INTERVAL 60 DAY AS tenure_fixed,
       if(strftime(year_ago, '%d') = strftime(as_of, '%d'), year_ago,
          last_day(year_ago) + TIME '23:59:59') AS recent_calendar,
       if(strftime(months_ago, '%d') = strftime(as_of, '%d'), months_ago,
          last_day(months_ago) + TIME '23:59:59') AS tenure_calendar
FROM (SELECT *, as_of - INTERVAL 12 MONTH AS year_ago, as_of - INTERVAL 2 MONTH AS months_ago
      FROM daily_runs)
