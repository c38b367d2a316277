-- uses: member_values
SELECT series AS column_name, count(value) AS cnt, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value,
       floor(quantile_cont(value, 0.25))::BIGINT AS p25,
       floor(quantile_cont(value, 0.5))::BIGINT AS p50,
       floor(quantile_cont(value, 0.75))::BIGINT AS p75,
       max(value) AS max_value
FROM unnest(['user_editcount', 'user_editcount_ns0_all_time', 'user_editcount_ns0_last_year'])
    profiled(series)
LEFT JOIN member_values USING (series)
GROUP BY series
