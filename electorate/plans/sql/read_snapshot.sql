SELECT DISTINCT file_name, line_no,
       TIMESTAMP '1970-01-01' + to_seconds(try_cast(file_name[8:17] AS BIGINT)) AS dumped_at,
       try_cast(field[2] AS BIGINT) AS user_id,
       if(field[3] LIKE '"%"', replace(field[3][2:-2], '""', '"'), field[3]) AS user_name,
       try_cast(field[4] AS BIGINT) AS user_editcount,
       nullif(field[5][1:14], '') AS user_registration,
       try_cast(field[6] AS BIGINT) AS user_editcount_ns0_last_year,
       try_cast(field[7] AS BIGINT) AS user_editcount_ns0_all_time,
       try_strptime(user_registration, '%Y%m%d%H%M%S') AS registration
FROM (SELECT *, string_split(line, chr(9)) AS field FROM snapshot_lines)
WHERE regexp_full_match(file_name, 'result_[0-9]{10}(\.[0-9]+)?\.tsv') AND line_no != 0
  AND len(field) = 7
  AND list_bool_and([regexp_full_match(field[i], '[0-9]{1,18}') FOR i IN [1, 2, 4, 6, 7]])
  AND (field[5] = '' OR regexp_full_match(field[5], '[0-9]{14}(\.0)?') AND registration IS NOT NULL)
