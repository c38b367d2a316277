-- uses: eligible_accounts
SELECT row_number() OVER (ORDER BY line_no) - 1 AS line_no, line FROM series_lines
UNION ALL
SELECT (SELECT count(*) FROM series_lines), format('2024/03/01,{},"grtv"', count(*))
FROM eligible_accounts
