-- uses: run, standings
WITH flips AS (
    SELECT standings.* FROM standings, run WHERE moment <= as_of
    QUALIFY eligible != lag(eligible, 1, false) OVER (PARTITION BY user_id ORDER BY moment)
)
SELECT user_id, (row_number() OVER timeline + 1) // 2 AS spell_no,
       moment AS starts_at, lead(moment) OVER timeline AS ends_at
FROM flips
WINDOW timeline AS (PARTITION BY user_id ORDER BY moment)
QUALIFY eligible
