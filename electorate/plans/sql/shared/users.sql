SELECT user_id, user_name, user_editcount, user_registration,
       CASE WHEN regexp_full_match(user_registration, '[0-9]{14}')
            THEN try_strptime(user_registration, '%Y%m%d%H%M%S') END AS registration,
       coalesce(user_editcount >= 200, false) AS counter_ok,
       EXISTS (FROM memberships WHERE ug_user = user_id AND ug_group = 'bot') AS is_bot
FROM (SELECT user_id, decode(user_name) AS user_name, user_editcount,
             decode(user_registration) AS user_registration
      FROM accounts)
