-- uses: eligible_accounts
SELECT year(pseudo_registration) AS year, count(*) AS cnt, 'accounts_by_year' AS series
FROM eligible_accounts
GROUP BY year
