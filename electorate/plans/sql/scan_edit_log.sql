-- uses: timed_revisions
SELECT table_name, coalesce(strftime(edited_at, '%Y-%m'), 'all') AS month, count(*) AS row_count,
       sum(len(nulls.list_filter(lambda is_null: is_null)))::BIGINT AS null_cells,
       min(id) AS min_id, max(id) AS max_id,
       min(edited_at) AS first_time, max(edited_at) AS last_time
FROM (SELECT 'revisions' AS table_name, rev_id AS id, edited_at, []::BOOLEAN[] AS nulls
      FROM timed_revisions
      UNION ALL SELECT 'wiki_pages', page_id, NULL, [] FROM wiki_pages
      UNION ALL SELECT 'actors', actor_id, NULL, [actor_user IS NULL] FROM actors
      UNION ALL SELECT 'accounts', user_id, NULL,
                       [user_editcount IS NULL, user_registration IS NULL] FROM accounts
      UNION ALL SELECT 'memberships', ug_user, NULL, [ug_user IS NULL] FROM memberships)
GROUP BY table_name, month
