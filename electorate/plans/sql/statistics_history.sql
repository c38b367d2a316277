-- uses: daily_voters
SELECT date, column_name, count(*) AS cnt, avg(value) AS mean, min(value) AS min_value,
       floor(quantile_cont(value, 0.25))::BIGINT AS p25,
       floor(quantile_cont(value, 0.5))::BIGINT AS p50,
       floor(quantile_cont(value, 0.75))::BIGINT AS p75,
       max(value) AS max_value
FROM daily_voters
UNPIVOT (value FOR column_name IN (user_editcount_ns0_all_time, user_editcount_ns0_last_year))
WHERE day(date) = 1
GROUP BY ALL
