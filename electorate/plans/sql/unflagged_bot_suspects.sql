-- uses: edit_rows, eligible_accounts
SELECT user_id, user_name, burst AS peak_edits, edited_at AS peak_start
FROM (SELECT user_id, user_name, edited_at,
             count(*) OVER (PARTITION BY user_id ORDER BY edited_at
                            RANGE BETWEEN CURRENT ROW AND INTERVAL 599 SECOND FOLLOWING) AS burst
      FROM edit_rows SEMI JOIN eligible_accounts USING (user_id))
WHERE burst >= 50
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY burst DESC, edited_at) = 1
