-- uses: timed_revisions, users, standings
SELECT date_trunc('month', edited_at)::DATE AS month,
       CASE WHEN users.user_id IS NULL THEN 'no_account' WHEN is_bot THEN 'bot'
            WHEN eligible THEN 'eligible' ELSE 'not_eligible' END AS status,
       count(*) AS revision_count, count(*) FILTER (is_article) AS article_revisions,
       count(DISTINCT rev_actor) AS actor_count
FROM timed_revisions
LEFT JOIN actors ON actor_id = rev_actor
LEFT JOIN users ON users.user_id = actor_user
LEFT JOIN standings ON standings.user_id = users.user_id AND moment = edited_at
GROUP BY ALL
