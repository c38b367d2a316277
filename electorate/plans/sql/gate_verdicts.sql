-- uses: run, users, account_activity
SELECT user_id, counter_ok,
       coalesce(recent_article_edits >= 50, false) AS recent_ok,
       NOT is_bot AS not_bot,
       coalesce(first_edit <= as_of - INTERVAL 60 DAY, false) AS tenure_ok,
       coalesce(article_edits >= 200, false) AS lifetime_ok,
       counter_ok AND recent_ok AND not_bot AND tenure_ok AND lifetime_ok AS eligible,
       greatest(50 - coalesce(recent_article_edits, 0), 0) AS recent_short,
       greatest(200 - coalesce(article_edits, 0), 0) AS lifetime_short
FROM run, users LEFT JOIN account_activity USING (user_id)
