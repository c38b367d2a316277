-- uses: member_values
SELECT series, value AS editcount, count(*) AS cnt FROM member_values GROUP BY ALL
