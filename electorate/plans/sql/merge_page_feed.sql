SELECT page_id, page_namespace, 'kept' AS origin
FROM wiki_pages ANTI JOIN page_feed USING (page_id)
UNION ALL
SELECT DISTINCT page_id, newest.page_namespace,
       CASE WHEN wiki_pages.page_id IS NULL THEN 'inserted'
            WHEN wiki_pages.page_namespace != newest.page_namespace THEN 'moved' ELSE 'kept' END
FROM (FROM page_feed QUALIFY change_id = max(change_id) OVER (PARTITION BY page_id)) newest
LEFT JOIN wiki_pages USING (page_id)
WHERE newest.page_namespace IS NOT NULL
