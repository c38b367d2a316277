-- uses: users, eligible_accounts, merge_revision_feed, merge_page_feed
SELECT user_id, if(is_member, if(was_member, 'stayed', 'joined'), 'left') AS change,
       user_editcount_ns0_all_time, user_editcount_ns0_last_year
FROM (SELECT user_id, user_id IN (SELECT user_id FROM eligible_accounts) AS was_member,
             count(*) FILTER (page_namespace = 0) AS user_editcount_ns0_all_time,
             count(*) FILTER (page_namespace = 0 AND rev_timestamp > '2023-04-02 05:42:00')
                 AS user_editcount_ns0_last_year,
             counter_ok AND NOT is_bot AND user_editcount_ns0_all_time >= 200
                 AND user_editcount_ns0_last_year >= 50
                 AND min(rev_timestamp) <= '2024-02-01 05:42:00' AS is_member
      FROM users
      LEFT JOIN actors ON actor_user = user_id
      LEFT JOIN merge_revision_feed ON rev_actor = actor_id
      LEFT JOIN merge_page_feed ON page_id = rev_page
      GROUP BY user_id, counter_ok, is_bot)
WHERE is_member OR was_member
