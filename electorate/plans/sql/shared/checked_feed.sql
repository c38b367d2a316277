SELECT DISTINCT rev_id, rev_page, rev_actor,
       CASE WHEN regexp_full_match(rev_timestamp::VARCHAR, '[0-9]{14}')
            THEN try_strptime(rev_timestamp::VARCHAR, '%Y%m%d%H%M%S') END AS edited_at,
       logged_at,
       CASE WHEN rev_page IS NULL THEN 'no_page' WHEN rev_actor IS NULL THEN 'no_actor'
            WHEN edited_at IS NULL THEN 'bad_time' ELSE 'accepted' END AS status
FROM revision_feed
