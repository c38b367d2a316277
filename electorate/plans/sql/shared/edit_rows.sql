-- uses: timed_revisions, users
SELECT timed_revisions.*, users.*
FROM timed_revisions JOIN actors ON actor_id = rev_actor JOIN users ON user_id = actor_user
