-- uses: users, account_activity
SELECT user_id, user_editcount, coalesce(a.edits, 0) AS edits,
       coalesce(a.article_edits, 0) AS article_edits,
       user_editcount - coalesce(a.edits, 0) AS drift,
       coalesce(a.article_edits, 0) >= 200 AND NOT counter_ok AS held_back
FROM users LEFT JOIN account_activity a USING (user_id)
WHERE drift IS DISTINCT FROM 0
