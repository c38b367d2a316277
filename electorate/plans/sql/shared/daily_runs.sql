-- uses: run, timed_revisions
SELECT day::DATE AS date, day + INTERVAL '5 hours 42 minutes' AS as_of
FROM (SELECT unnest(generate_series(min(edited_at)::DATE, min(as_of)::DATE, INTERVAL 1 DAY)) AS day
      FROM timed_revisions, run)
