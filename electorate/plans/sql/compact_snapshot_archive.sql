-- uses: listings
SELECT user_id, first_file, user_name, valid_from,
       (SELECT min(dumped_at) FROM listings WHERE dump_no = last_no + 1) AS valid_to,
       dumps, last_all_time
FROM (SELECT user_id, user_name, arg_min(file_name, dump_no) AS first_file,
             min(dumped_at) AS valid_from, max(dump_no) AS last_no, count(*) AS dumps,
             arg_max(user_editcount_ns0_all_time, dump_no) AS last_all_time
      FROM (SELECT *, dump_no - row_number() OVER (PARTITION BY user_id, user_name ORDER BY dump_no)
                          AS island
            FROM listings)
      GROUP BY user_id, user_name, island)
