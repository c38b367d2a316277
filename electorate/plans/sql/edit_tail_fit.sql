-- uses: member_values
WITH tails AS (
    SELECT series, x_min, count(*) AS tail_cnt,
           1 + count(*) / sum(ln(value / (x_min::DOUBLE - 0.5))) AS alpha
    FROM (SELECT DISTINCT series, value AS x_min FROM member_values)
    JOIN member_values USING (series)
    WHERE value >= x_min
    GROUP BY series, x_min
), fits AS (
    SELECT fit.*,
           max(abs(point.tail_cnt / fit.tail_cnt
                   - pow((point.x_min::DOUBLE - 0.5) / (fit.x_min::DOUBLE - 0.5), 1 - fit.alpha)))
               AS distance
    FROM tails fit JOIN tails point ON point.series = fit.series AND point.x_min >= fit.x_min
    WHERE fit.tail_cnt >= 10
    GROUP BY ALL
)
FROM fits QUALIFY row_number() OVER (PARTITION BY series ORDER BY distance, x_min) = 1
