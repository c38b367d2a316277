-- uses: read_snapshot, timed_revisions
SELECT file_name, count(*) AS cnt, count(*) FILTER (registration IS NULL) AS registration_unknown,
       count(*) FILTER (year(registration) = 2005) AS registration_in_year,
       floor(median(user_editcount::DECIMAL(20, 1)))::BIGINT AS median_editcount,
       floor(median(user_editcount_ns0_all_time::DECIMAL(20, 1)))::BIGINT AS median_all_time,
       floor(median(user_editcount_ns0_last_year::DECIMAL(20, 1)))::BIGINT AS median_last_year,
       min(coalesce(registration, first_edit))::DATE AS min_registration,
       median(coalesce(registration, first_edit))::DATE AS median_registration
FROM read_snapshot
LEFT JOIN (SELECT actor_user AS user_id, min(edited_at) AS first_edit
           FROM timed_revisions JOIN actors ON actor_id = rev_actor GROUP BY ALL) USING (user_id)
GROUP BY file_name
