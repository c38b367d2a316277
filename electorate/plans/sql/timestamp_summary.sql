-- uses: eligible_accounts
SELECT count(*) AS cnt,
       avg(pseudo_registration)::DATE AS mean_date,
       min(pseudo_registration)::DATE AS min_date,
       quantile_cont(pseudo_registration, 0.25)::DATE AS p25_date,
       quantile_cont(pseudo_registration, 0.5)::DATE AS p50_date,
       quantile_cont(pseudo_registration, 0.75)::DATE AS p75_date,
       max(pseudo_registration)::DATE AS max_date
FROM eligible_accounts
