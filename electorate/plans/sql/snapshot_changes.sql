-- uses: listings
SELECT file_name, user_id,
       CASE WHEN old_name IS NULL THEN 'joined' WHEN new_name IS NULL THEN 'left'
            ELSE 'renamed' END AS change,
       old_name, new_name
FROM (SELECT dump_no + 1 AS dump_no, user_id, user_name AS old_name FROM listings)
FULL JOIN (SELECT dump_no, user_id, user_name AS new_name FROM listings) USING (dump_no, user_id)
JOIN (SELECT DISTINCT dump_no, file_name FROM listings) USING (dump_no)
WHERE dump_no > 1 AND old_name IS DISTINCT FROM new_name
