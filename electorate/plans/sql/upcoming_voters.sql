-- uses: run, edit_rows
SELECT user_id, min(edited_at) + INTERVAL 60 DAY AS starts_at,
       (list(edited_at ORDER BY edited_at DESC) FILTER (is_article))[50] + INTERVAL 365 DAY
           AS lapses_at
FROM run JOIN edit_rows ON edited_at <= as_of
WHERE counter_ok AND NOT is_bot
GROUP BY user_id, as_of
HAVING count(*) FILTER (is_article) >= 200 AND starts_at > as_of
