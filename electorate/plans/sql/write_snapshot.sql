-- uses: eligible_accounts
SELECT row_number() OVER (ORDER BY user_id) - 1 AS row_index, user_id, user_name, user_editcount,
       nullif(user_registration, '') AS user_registration,
       user_editcount_ns0_last_year, user_editcount_ns0_all_time
FROM eligible_accounts
