-- uses: edit_rows
SELECT user_id, count(*) AS user_editcount_ns0_all_time
FROM edit_rows
WHERE counter_ok AND is_article
GROUP BY user_id
