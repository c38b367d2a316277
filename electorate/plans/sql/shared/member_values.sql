-- uses: eligible_accounts
SELECT user_id, series, value
FROM eligible_accounts
UNPIVOT (value FOR series IN (
    user_editcount, user_editcount_ns0_all_time, user_editcount_ns0_last_year))
