-- uses: run, edit_rows, eligible_accounts
WITH grid AS (
    FROM unnest([100, 200, 500]::BIGINT[]) a(min_total_edits),
         unnest([10, 50, 100]::BIGINT[]) b(min_recent_edits),
         unnest([180, 365, 730]::BIGINT[]) c(recent_days),
         unnest([30, 60, 180]::BIGINT[]) d(tenure_days),
         unnest([[0], [0, 6, 10, 14]]) e(counted)
), qualified AS (
    SELECT min_total_edits, min_recent_edits, recent_days, tenure_days, counted, user_id,
           user_id IN (SELECT user_id FROM eligible_accounts) AS is_member
    FROM grid, run, edit_rows
    WHERE NOT is_bot AND user_editcount >= min_total_edits
    GROUP BY min_total_edits, min_recent_edits, recent_days, tenure_days, counted, user_id
    HAVING count(*) FILTER (list_contains(counted, page_namespace)) >= min_total_edits
       AND count(*) FILTER (list_contains(counted, page_namespace)
                            AND edited_at > as_of - to_days(recent_days)) >= min_recent_edits
       AND bool_or(edited_at <= as_of - to_days(tenure_days))
)
SELECT min_total_edits, min_recent_edits, recent_days, tenure_days,
       array_to_string(counted, ',') AS namespaces,
       count(user_id) AS cnt, count(*) FILTER (NOT is_member) AS gained,
       (SELECT count(*) FROM eligible_accounts) - count(*) FILTER (is_member) AS lost
FROM grid
LEFT JOIN qualified USING (min_total_edits, min_recent_edits, recent_days, tenure_days, counted)
GROUP BY min_total_edits, min_recent_edits, recent_days, tenure_days, counted
