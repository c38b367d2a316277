-- uses: edit_rows
SELECT as_of, user_id, user_name,
       count(*) FILTER (is_article) AS user_editcount_ns0_all_time,
       count(*) FILTER (is_article AND edited_at > as_of - INTERVAL 365 DAY)
           AS user_editcount_ns0_last_year
FROM (VALUES (TIMESTAMP '2020-06-15 12:00:00'), (TIMESTAMP '2021-11-20 18:30:00'),
             (TIMESTAMP '2023-09-10 00:00:00'), (TIMESTAMP '2024-03-01 05:42:00')) votes(as_of)
JOIN edit_rows ON edited_at <= as_of
WHERE counter_ok AND NOT is_bot
GROUP BY as_of, user_id, user_name
HAVING user_editcount_ns0_all_time >= 200 AND user_editcount_ns0_last_year >= 50
   AND min(edited_at) <= as_of - INTERVAL 60 DAY
