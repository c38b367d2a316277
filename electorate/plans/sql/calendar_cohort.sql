-- uses: cutoffs, edit_rows
SELECT as_of, user_id,
       count(*) FILTER (is_article) AS user_editcount_ns0_all_time,
       count(*) FILTER (is_article AND edited_at > recent_calendar) AS user_editcount_ns0_last_year
FROM cutoffs, edit_rows
WHERE date >= DATE '2024-02-29' AND counter_ok AND NOT is_bot
GROUP BY as_of, user_id
HAVING user_editcount_ns0_all_time >= 200 AND user_editcount_ns0_last_year >= 50
   AND bool_or(edited_at <= tenure_calendar)
