-- uses: daily_voters, eligibility_history
WITH moves AS (
    SELECT date,
           count(*) FILTER (date = debut) AS first_entries,
           count(*) FILTER (yesterday.user_id IS NULL AND date > debut) AS returns,
           count(*) FILTER (today.user_id IS NULL) AS exits
    FROM (SELECT date, user_id, min(date) OVER (PARTITION BY user_id) AS debut
          FROM daily_voters) today
    FULL JOIN (SELECT date + 1 AS date, user_id FROM daily_voters) yesterday USING (date, user_id)
    GROUP BY date
)
SELECT date_trunc('month', date)::DATE AS month,
       coalesce(sum(first_entries), 0)::BIGINT AS first_entries,
       coalesce(sum(returns), 0)::BIGINT AS returns,
       coalesce(sum(exits), 0)::BIGINT AS exits,
       arg_max(cnt, date) AS cnt
FROM eligibility_history LEFT JOIN moves USING (date)
GROUP BY month
