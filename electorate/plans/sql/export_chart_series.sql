-- uses: accounts_per_registration_year, accounts_per_edit_count
WITH charts(dataset, heading, series) AS (VALUES
    ('account_registration_year', 'year', 'accounts_by_year'),
    ('account_editcount', 'editcount', 'user_editcount'),
    ('account_editcount_ns0', 'editcount', 'user_editcount_ns0_all_time'),
    ('account_editcount_ns0_past_year', 'editcount', 'user_editcount_ns0_last_year'))
SELECT dataset, 0::BIGINT AS line_no, heading || ',cnt,series' AS line FROM charts
UNION ALL
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY editcount),
       format('{},{},"{}"', editcount, cnt, series)
FROM (FROM accounts_per_edit_count
      UNION ALL SELECT series, year, cnt FROM accounts_per_registration_year)
JOIN charts USING (series)
