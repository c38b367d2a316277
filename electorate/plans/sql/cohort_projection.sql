-- uses: edit_rows
WITH RECURSIVE judged AS (
    SELECT user_id, as_of,
           count(*) FILTER (is_article AND edited_at > as_of - INTERVAL 365 DAY) AS recent,
           CASE WHEN counter_ok AND count(*) FILTER (is_article) >= 200 AND recent >= 50
                     AND min(edited_at) <= as_of - INTERVAL 60 DAY THEN 'eligible'
                WHEN recent > 0 THEN 'active' ELSE 'idle' END AS state
    FROM (VALUES (TIMESTAMP '2023-03-02 05:42:00'), (TIMESTAMP '2024-03-01 05:42:00')) ends(as_of)
    JOIN edit_rows ON edited_at <= as_of
    WHERE NOT is_bot
    GROUP BY user_id, as_of, counter_ok
), moves AS (
    SELECT max(state) FILTER (year(as_of) = 2023) AS earlier,
           max(state) FILTER (year(as_of) = 2024) AS later
    FROM judged GROUP BY user_id
), states AS (
    SELECT state, (SELECT count(*) FROM moves WHERE later = state) AS size,
           (SELECT count(*) FROM moves WHERE earlier = state) AS earlier_size,
           (SELECT count(*) FROM moves WHERE later = state AND earlier IS NULL) AS inflow
    FROM unnest(['eligible', 'active', 'idle']) names(state)
), chances AS (
    SELECT a.state AS source, b.state AS target, b.inflow,
           if(a.earlier_size = 0, (a.state = b.state)::DOUBLE,
              (SELECT count(*) FROM moves WHERE earlier = a.state AND later = b.state)
                  / a.earlier_size) AS share
    FROM states a, states b
), path(years_ahead, state, expected) AS (
    SELECT 0::BIGINT, state, size::DOUBLE FROM states
    UNION ALL
    SELECT years_ahead + 1, target, inflow + sum(expected * share)
    FROM path JOIN chances ON source = state
    WHERE years_ahead < 10
    GROUP BY years_ahead, target, inflow
)
FROM path
