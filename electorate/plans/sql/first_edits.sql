-- uses: timed_revisions
SELECT actor_user AS user_id, min(edited_at) AS first_edit
FROM timed_revisions JOIN actors ON actor_id = rev_actor
WHERE actor_user IS NOT NULL
GROUP BY actor_user
