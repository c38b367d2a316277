-- uses: attribute_edits
SELECT user_id, count(*) AS edits, count(*) FILTER (is_article) AS article_edits,
       count(*) FILTER (is_article AND is_recent) AS recent_article_edits,
       min(edited_at) AS first_edit, max(edited_at) AS last_edit
FROM attribute_edits
GROUP BY user_id
