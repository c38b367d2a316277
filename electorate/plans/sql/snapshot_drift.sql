-- uses: listings, edit_rows
SELECT file_name, count(dumped) AS listed, count(found) AS recomputed,
       count(*) FILTER (found IS NULL) AS only_listed,
       count(*) FILTER (dumped IS NULL) AS only_recomputed,
       count(*) FILTER (dumped != found) AS count_changed
FROM (SELECT file_name, user_id, user_editcount_ns0_all_time AS dumped FROM listings)
FULL JOIN (
    SELECT file_name, user_id, count(*) FILTER (is_article) AS found
    FROM (SELECT DISTINCT file_name, dumped_at FROM listings)
    JOIN edit_rows ON edited_at <= dumped_at
    WHERE counter_ok AND NOT is_bot
    GROUP BY file_name, dumped_at, user_id
    HAVING found >= 200 AND min(edited_at) <= dumped_at - INTERVAL 60 DAY
       AND count(*) FILTER (is_article AND edited_at > dumped_at - INTERVAL 365 DAY) >= 50
) USING (file_name, user_id)
GROUP BY file_name
