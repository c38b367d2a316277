-- uses: point_in_time_cohorts, eligibility_spells
SELECT as_of, user_id, starts_at AS since, spell_no = 1 AS is_debut
FROM point_in_time_cohorts voter JOIN eligibility_spells USING (user_id)
WHERE starts_at <= as_of AND coalesce(ends_at > as_of, true)
  AND NOT EXISTS (
      FROM eligibility_spells earlier
      WHERE earlier.user_id = voter.user_id AND earlier.starts_at <= as_of - INTERVAL 14 DAY
        AND coalesce(earlier.ends_at > as_of - INTERVAL 14 DAY, true))
