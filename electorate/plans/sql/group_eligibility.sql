-- uses: gate_verdicts
SELECT *, eligible / nullif(group_size, 0) AS share
FROM (SELECT ug_group, count(DISTINCT user_id) AS group_size,
             count(DISTINCT user_id) FILTER (eligible) AS eligible,
             count(DISTINCT user_id)
                 FILTER (NOT not_bot AND counter_ok AND recent_ok AND tenure_ok AND lifetime_ok)
                 AS barred_as_bot
      FROM memberships LEFT JOIN gate_verdicts ON user_id = ug_user
      GROUP BY ug_group)
