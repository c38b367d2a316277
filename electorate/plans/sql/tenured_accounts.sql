-- uses: users, attribute_edits
SELECT user_id
FROM users
WHERE counter_ok AND user_id IN (SELECT user_id FROM attribute_edits WHERE gives_tenure)
