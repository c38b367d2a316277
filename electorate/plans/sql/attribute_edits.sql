-- uses: run, edit_rows
SELECT rev_id, user_id, rev_page AS page_id, page_namespace, edited_at, is_article,
       edited_at > as_of - INTERVAL 365 DAY AS is_recent,
       edited_at <= as_of - INTERVAL 60 DAY AS gives_tenure,
       is_bot
FROM edit_rows, run
