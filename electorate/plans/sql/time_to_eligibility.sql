-- uses: run, edit_rows, eligibility_spells
SELECT year(first_edit) AS year, count(*) AS newcomers, count(wait) AS reached,
       count(*) FILTER (wait < 365) AS within_year, median(wait) AS median_days
FROM (SELECT first_edit, date_diff('second', first_edit, starts_at) // 86400 AS wait
      FROM (SELECT user_id, min(edited_at) AS first_edit
            FROM edit_rows, run WHERE NOT is_bot AND edited_at <= as_of GROUP BY user_id)
      LEFT JOIN (FROM eligibility_spells WHERE spell_no = 1) USING (user_id))
GROUP BY year
