-- uses: users, attribute_edits
SELECT user_id, user_name, user_editcount, user_registration,
       count(*) AS user_editcount_ns0_last_year
FROM attribute_edits JOIN users USING (user_id)
WHERE counter_ok AND is_article AND is_recent
GROUP BY ALL
HAVING count(*) >= 50
