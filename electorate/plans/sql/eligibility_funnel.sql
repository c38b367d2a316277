-- uses: recent_edit_counts, tenured_accounts, lifetime_edit_counts, eligible_accounts
SELECT 'recent' AS stage, count(*) AS cnt FROM recent_edit_counts
UNION ALL SELECT 'bot_rows', count(*) FROM memberships WHERE ug_group = 'bot'
UNION ALL SELECT 'tenured', count(*) FROM tenured_accounts
UNION ALL SELECT 'any_article_edit', count(*) FROM lifetime_edit_counts
UNION ALL SELECT 'lifetime', count(*) FROM lifetime_edit_counts
          WHERE user_editcount_ns0_all_time >= 200
UNION ALL SELECT 'eligible', count(*) FROM eligible_accounts
