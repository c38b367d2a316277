-- uses: member_values
SELECT series, bin_low, bin_high, count(*) AS cnt
FROM (SELECT 1::BIGINT << power AS bin_low, bin_low - 1 + bin_low AS bin_high
      FROM range(63) powers(power))
JOIN member_values ON value BETWEEN bin_low AND bin_high
GROUP BY ALL
