-- uses: eligible_accounts
SELECT count(*) AS cnt, 1709271720::BIGINT AS timestamp,
       '1. March 2024, 5:42:00 (UTC)' AS timestamp_formatted,
       count(*) FILTER (registration IS NULL) AS registration_unknown,
       count(*) FILTER (year(registration) = 2005) AS registration_in_year
FROM eligible_accounts
