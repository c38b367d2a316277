-- uses: edit_rows
-- Each account's verdict at every second at which it could change.
WITH made AS (
    SELECT user_id, edited_at,
           sum(count(*) FILTER (is_article)) OVER (PARTITION BY user_id ORDER BY edited_at)
               AS total,
           min(edited_at) OVER (PARTITION BY user_id) AS first_edit
    FROM edit_rows WHERE counter_ok AND NOT is_bot GROUP BY user_id, edited_at
), moments AS (
    SELECT DISTINCT user_id,
           unnest([edited_at, edited_at + INTERVAL 365 DAY, first_edit + INTERVAL 60 DAY]) AS moment
    FROM made
)
SELECT m.user_id, moment,
       latest.total >= 200 AND latest.total - coalesce(expired.total, 0) >= 50
           AND latest.first_edit <= moment - INTERVAL 60 DAY AS eligible
FROM moments m
ASOF JOIN made latest ON latest.user_id = m.user_id AND moment >= latest.edited_at
ASOF LEFT JOIN made expired
    ON expired.user_id = m.user_id AND moment - INTERVAL 365 DAY >= expired.edited_at
