-- uses: attribute_edits, eligible_accounts
SELECT user_id, count(*) FILTER (surplus) AS surplus_edits,
       count(*) FILTER (surplus AND is_article) AS surplus_article_edits,
       eligible,
       eligible AND count(*) FILTER (NOT surplus AND is_article) >= 200
           AND count(*) FILTER (NOT surplus AND is_article AND is_recent) >= 50 AS eligible_without
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, page_id, edited_at) > 1 AS surplus,
             user_id IN (SELECT user_id FROM eligible_accounts) AS eligible
      FROM attribute_edits)
GROUP BY user_id, eligible
HAVING surplus_edits > 0
