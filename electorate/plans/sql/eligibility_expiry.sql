-- uses: run, edit_rows, point_in_time_cohorts
SELECT user_id, lapses_at, date_diff('second', as_of, lapses_at) // 86400 AS days_left, edits_needed
FROM (SELECT user_id, as_of,
             list(edited_at ORDER BY edited_at DESC)[50] + INTERVAL 365 DAY AS lapses_at,
             greatest(50 - count(*) FILTER (edited_at > as_of - INTERVAL 275 DAY), 0)
                 AS edits_needed
      FROM run JOIN point_in_time_cohorts USING (as_of) JOIN edit_rows USING (user_id)
      WHERE is_article AND edited_at <= as_of
      GROUP BY user_id, as_of)
