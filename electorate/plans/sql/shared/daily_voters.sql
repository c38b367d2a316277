-- uses: daily_runs, edit_rows
SELECT date, user_id,
       count(*) FILTER (is_article) AS user_editcount_ns0_all_time,
       count(*) FILTER (is_article AND edited_at > as_of - INTERVAL 365 DAY)
           AS user_editcount_ns0_last_year
FROM daily_runs JOIN edit_rows ON edited_at <= as_of
WHERE counter_ok AND NOT is_bot
GROUP BY date, as_of, user_id
HAVING user_editcount_ns0_all_time >= 200 AND user_editcount_ns0_last_year >= 50
   AND min(edited_at) <= as_of - INTERVAL 60 DAY
