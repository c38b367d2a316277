-- uses: timed_revisions, checked_feed
SELECT rev_id, coalesce(feed.rev_page, stored.rev_page) AS rev_page,
       coalesce(feed.rev_actor, stored.rev_actor) AS rev_actor,
       coalesce(feed.edited_at, stored.edited_at) AS rev_timestamp,
       CASE WHEN stored.rev_id IS NULL THEN 'inserted'
            WHEN feed.rev_page != stored.rev_page OR feed.rev_actor != stored.rev_actor
                OR feed.edited_at != stored.edited_at THEN 'updated'
            ELSE 'kept' END AS origin
FROM timed_revisions stored
FULL JOIN (FROM checked_feed WHERE status = 'accepted') feed USING (rev_id)
