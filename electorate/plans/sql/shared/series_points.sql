SELECT part.label AS series, try_strptime(part.day, '%Y/%m/%d')::DATE AS date,
       arg_max(try_cast(part.number AS BIGINT), line_no) AS cnt, count(*) AS points
FROM (SELECT line_no, regexp_extract(line, '^([0-9]{4}/[0-9]{2}/[0-9]{2}),([0-9]{1,18}),"([^"]+)"$',
                                     ['day', 'number', 'label']) AS part
      FROM series_lines)
WHERE date IS NOT NULL
GROUP BY ALL
