-- uses: vote_standings, impute_registration
SELECT vote_id, year(pseudo_registration) AS year, count(*) AS electorate,
       count(took_part) AS voted, voted / electorate AS turnout
FROM vote_standings
JOIN impute_registration USING (user_id)
LEFT JOIN (SELECT DISTINCT vote_id, user_id, true AS took_part FROM ballots) USING (vote_id, user_id)
WHERE tenure_ok AND lifetime_ok AND recent_ok
GROUP BY vote_id, year
