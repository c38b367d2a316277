-- uses: daily_runs, daily_voters, edit_rows
WITH next_move AS (
    SELECT date, page_id AS rev_page,
           arg_min(old_namespace IS NOT DISTINCT FROM 0, (changed_at, log_id)) AS was_article
    FROM daily_runs JOIN page_log ON changed_at > as_of GROUP BY ALL
), next_flag AS (
    SELECT date, ug_user AS user_id, arg_min(NOT granted, (changed_at, log_id)) AS was_bot
    FROM daily_runs JOIN membership_log ON changed_at > as_of AND ug_group = 'bot' GROUP BY ALL
), past_voters AS (
    SELECT date, user_id, true AS past
    FROM (SELECT date, user_id, is_bot
          FROM daily_runs JOIN edit_rows ON edited_at <= as_of AND counter_ok
          LEFT JOIN next_move USING (date, rev_page)
          GROUP BY date, as_of, user_id, is_bot
          HAVING count_if(coalesce(was_article, is_article)) >= 200
             AND count_if(coalesce(was_article, is_article)
                          AND edited_at > as_of - INTERVAL 365 DAY) >= 50
             AND min(edited_at) <= as_of - INTERVAL 60 DAY)
    LEFT JOIN next_flag USING (date, user_id)
    WHERE NOT coalesce(was_bot, is_bot)
)
SELECT date, count(past) AS cnt, count(today) AS cnt_current,
       count(past) FILTER (today IS NULL) AS only_past,
       count(today) FILTER (past IS NULL) AS only_current
FROM past_voters
FULL JOIN (SELECT date, user_id, true AS today FROM daily_voters) USING (date, user_id)
RIGHT JOIN daily_runs USING (date)
GROUP BY date
