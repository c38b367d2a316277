-- uses: run, timed_revisions, users
SELECT check_name, table_name, count(offends) AS checked, count(*) FILTER (offends) AS violations
FROM (VALUES ('revision_without_page', 'revisions'), ('revision_without_actor', 'revisions'),
             ('revision_after_run', 'revisions'), ('actor_without_account', 'actors'),
             ('account_with_several_actors', 'accounts'), ('counter_missing', 'accounts'),
             ('registration_invalid', 'accounts'), ('membership_without_account', 'memberships'),
             ('membership_repeated', 'memberships')) checks(check_name, table_name)
LEFT JOIN (
    SELECT 'revision_without_page', page_namespace IS NULL FROM timed_revisions
    UNION ALL
    SELECT 'revision_without_actor', NOT EXISTS (FROM actors WHERE actor_id = rev_actor)
    FROM revisions
    UNION ALL
    SELECT 'revision_after_run', edited_at > as_of FROM timed_revisions, run
    UNION ALL
    SELECT 'actor_without_account',
           actor_user IS NOT NULL AND NOT EXISTS (FROM accounts WHERE user_id = actor_user)
    FROM actors
    UNION ALL
    SELECT 'account_with_several_actors',
           (SELECT count(*) FROM actors WHERE actor_user = user_id) > 1
    FROM accounts
    UNION ALL
    SELECT 'counter_missing', user_editcount IS NULL FROM accounts
    UNION ALL
    SELECT 'registration_invalid', coalesce(user_registration, '') != '' AND registration IS NULL
    FROM users
    UNION ALL
    SELECT 'membership_without_account', NOT EXISTS (FROM accounts WHERE user_id = ug_user)
    FROM memberships
    UNION ALL
    SELECT 'membership_repeated', row_number() OVER (PARTITION BY ug_user, ug_group) > 1
    FROM memberships
) outcomes(check_name, offends) USING (check_name)
GROUP BY ALL
