-- uses: edit_rows
SELECT vote_id, user_id,
       min(edited_at) <= opened_at - INTERVAL 60 DAY AS tenure_ok,
       count(*) FILTER (is_article) >= 200 AS lifetime_ok,
       count(*) FILTER (is_article AND edited_at > opened_at - INTERVAL 365 DAY) >= 50 AS recent_ok
FROM votes JOIN edit_rows ON edited_at <= opened_at
WHERE counter_ok AND NOT is_bot
GROUP BY vote_id, opened_at, user_id
