-- uses: edit_rows, eligible_accounts
SELECT coalesce(edit_year, 'all') AS year, coalesce(place, 'all') AS namespace, count(*) AS edits,
       count(DISTINCT user_id) AS members, count(DISTINCT rev_page) AS page_count
FROM (SELECT user_id, rev_page, year(edited_at)::VARCHAR AS edit_year,
             coalesce(page_namespace::VARCHAR, 'missing') AS place
      FROM edit_rows SEMI JOIN eligible_accounts USING (user_id))
GROUP BY CUBE (edit_year, place)
HAVING count(*) > 0
