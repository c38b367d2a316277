-- uses: numeric_summary, timestamp_summary
SELECT measure, registration_date,
       max(cell) FILTER (column_name = 'user_editcount') AS user_editcount,
       max(cell) FILTER (column_name LIKE '%all_time') AS user_editcount_ns0_all_time,
       max(cell) FILTER (column_name LIKE '%last_year') AS user_editcount_ns0_last_year
FROM (SELECT column_name, unnest(['min', '25%', '50%', '75%', 'max', 'mean']) AS measure,
             unnest([min_date, p25_date, p50_date, p75_date, max_date, NULL]) AS registration_date,
             unnest([min_value, p25, p50, p75, max_value, round_even(mean, 0)::BIGINT]) AS cell
      FROM numeric_summary, timestamp_summary)
GROUP BY ALL
