-- uses: users, account_activity
SELECT user_id, user_name, registration, first_edit,
       coalesce(registration, first_edit) AS pseudo_registration,
       CASE WHEN registration IS NOT NULL THEN 'recorded'
            WHEN first_edit IS NOT NULL THEN 'first_edit' ELSE 'unknown' END AS source,
       coalesce(user_registration, '') != '' AND registration IS NULL AS malformed
FROM users LEFT JOIN account_activity USING (user_id)
