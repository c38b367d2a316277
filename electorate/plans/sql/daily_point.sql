-- uses: eligible_accounts
SELECT DATE '2024-03-01' AS date, count(*) AS cnt, 'grtv' AS series FROM eligible_accounts
