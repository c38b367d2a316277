-- uses: member_values
WITH ranked AS (
    SELECT series, value, row_number() OVER busiest AS place, sum(value) OVER busiest AS held,
           count(*) OVER (PARTITION BY series) AS n, sum(value) OVER (PARTITION BY series) AS total
    FROM member_values
    WINDOW busiest AS (PARTITION BY series ORDER BY value DESC, user_id)
), pairs AS (
    SELECT series, sum(abs(a.value - b.value)) AS differences
    FROM member_values a JOIN member_values b USING (series)
    GROUP BY series
)
SELECT series, total::BIGINT AS total, differences / (2 * n * total) AS gini,
       sum(value) FILTER (place <= ceil(n / 100)) / total AS top_1_share,
       sum(value) FILTER (place <= ceil(n / 10)) / total AS top_10_share,
       min(place) FILTER (2 * held >= total) AS members_for_half
FROM ranked JOIN pairs USING (series)
GROUP BY series, ranked.total, differences, n
