-- uses: report_summary, statistics_table, append_series, accounts_per_registration_year
SELECT 'snapshot' AS dataset, user_id::VARCHAR AS item, user_name AS value FROM eligible_accounts
UNION ALL
SELECT 'report', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM report_summary) ON COLUMNS(*))
UNION ALL
SELECT 'statistics', measure,
       concat(registration_date, '|', user_editcount, '|', user_editcount_ns0_all_time, '|',
              user_editcount_ns0_last_year)
FROM statistics_table
UNION ALL
SELECT 'time_series', line_no::VARCHAR, line FROM append_series
UNION ALL
SELECT 'account_registration_year', year::VARCHAR, cnt::VARCHAR FROM accounts_per_registration_year
