-- uses: eligible_accounts
SELECT year(pseudo_registration) AS year,
       row_number() OVER (PARTITION BY year ORDER BY user_editcount_ns0_last_year DESC, user_id)
           AS place,
       user_id, user_name, user_editcount_ns0_last_year,
       rank() OVER (ORDER BY user_editcount_ns0_last_year DESC) AS overall_rank
FROM eligible_accounts
QUALIFY place <= 10
