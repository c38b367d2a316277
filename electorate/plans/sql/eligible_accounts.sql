-- uses: users, account_activity, recent_edit_counts, lifetime_edit_counts, tenured_accounts
SELECT recent_edit_counts.*, user_editcount_ns0_all_time, registration,
       coalesce(registration, first_edit) AS pseudo_registration
FROM recent_edit_counts
JOIN tenured_accounts USING (user_id)
JOIN lifetime_edit_counts USING (user_id)
JOIN account_activity USING (user_id)
JOIN users USING (user_id)
WHERE user_editcount_ns0_all_time >= 200 AND NOT is_bot
