-- uses: series_points, eligible_accounts
SELECT series, date, cnt FROM series_points WHERE series != 'grtv' OR date != DATE '2024-03-01'
UNION ALL
SELECT 'grtv', DATE '2024-03-01', count(*) FROM eligible_accounts
