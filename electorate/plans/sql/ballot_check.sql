-- uses: users, vote_standings
SELECT *, count(*) OVER (PARTITION BY vote_id, choice) AS choice_cast,
       count(*) FILTER (verdict = 'counted') OVER (PARTITION BY vote_id, choice) AS choice_counted,
       count(*) FILTER (verdict = 'counted') OVER (PARTITION BY vote_id) AS vote_counted
FROM (SELECT ballot_id, vote_id, user_id, choice,
             CASE WHEN opened_at IS NULL THEN 'no_vote'
                  WHEN user_name IS NULL THEN 'no_account'
                  WHEN is_bot THEN 'bot'
                  WHEN NOT counter_ok THEN 'counter'
                  WHEN tenure_ok IS NOT TRUE THEN 'tenure'
                  WHEN NOT lifetime_ok THEN 'lifetime'
                  WHEN NOT recent_ok THEN 'recent'
                  WHEN ballot_id < max(ballot_id) OVER (PARTITION BY vote_id, user_id) THEN 'replaced'
                  ELSE 'counted' END AS verdict
      FROM (SELECT DISTINCT * FROM ballots)
      LEFT JOIN votes USING (vote_id)
      LEFT JOIN users USING (user_id)
      LEFT JOIN vote_standings USING (vote_id, user_id))
