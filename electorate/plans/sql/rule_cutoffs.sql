-- uses: cutoffs, timed_revisions
SELECT date, strftime(date, '%Y/%m/%d') AS series_date,
       strftime(recent_fixed, '%Y%m%d%H%M%S')::BIGINT AS recent_cutoff,
       strftime(tenure_fixed, '%Y%m%d%H%M%S')::BIGINT AS tenure_cutoff,
       strftime(recent_calendar, '%Y%m%d%H%M%S')::BIGINT AS recent_cutoff_calendar,
       strftime(tenure_calendar, '%Y%m%d%H%M%S')::BIGINT AS tenure_cutoff_calendar,
       (SELECT count(*) FROM timed_revisions
        WHERE edited_at > least(recent_fixed, recent_calendar)
          AND edited_at <= greatest(recent_fixed, recent_calendar)) AS recent_disputed,
       (SELECT count(*) FROM timed_revisions
        WHERE edited_at > least(tenure_fixed, tenure_calendar)
          AND edited_at <= greatest(tenure_fixed, tenure_calendar)) AS tenure_disputed
FROM cutoffs
