SELECT table_name, count(erased) AS rows_before, count(*) FILTER (erased) AS rows_erased,
       count(*) FILTER (NOT erased) AS rows_after,
       count(DISTINCT member_token) FILTER (erased) AS members_erased
FROM (SELECT unnest(['members_safe', 'enrollment_safe', 'pharmacy_claims_safe']) AS table_name)
LEFT JOIN (
    SELECT *, coalesce(
        member_token IN (SELECT member_token FROM latest_changes WHERE change_type = 'delete'),
            false
    ) AS erased
    FROM (
        SELECT 'members_safe' AS table_name, member_token FROM kept_members
        UNION ALL SELECT 'enrollment_safe', member_token FROM kept_enrollment
        UNION ALL SELECT 'pharmacy_claims_safe', member_token FROM kept_claims
    )
) USING (table_name)
GROUP BY table_name
