SELECT rev_id, rev_page, rev_actor, page_namespace,
       strptime(decode(rev_timestamp), '%Y%m%d%H%M%S') AS edited_at,
       coalesce(page_namespace = 0, false) AS is_article
FROM revisions LEFT JOIN wiki_pages ON page_id = rev_page
