-- uses: cutoffs, edit_rows
SELECT date, count(*) FILTER (fixed) AS cnt_fixed, count(*) FILTER (calendar) AS cnt_calendar,
       count(*) FILTER (fixed AND NOT calendar) AS only_fixed,
       count(*) FILTER (calendar AND NOT fixed) AS only_calendar
FROM cutoffs
LEFT JOIN (
    SELECT date,
           count(*) FILTER (is_article AND edited_at > recent_fixed) >= 50
               AND bool_or(edited_at <= tenure_fixed) AS fixed,
           count(*) FILTER (is_article AND edited_at > recent_calendar) >= 50
               AND bool_or(edited_at <= tenure_calendar) AS calendar
    FROM cutoffs JOIN edit_rows ON edited_at <= as_of
    WHERE counter_ok AND NOT is_bot
    GROUP BY date, user_id
    HAVING count(*) FILTER (is_article) >= 200
) USING (date)
GROUP BY date
