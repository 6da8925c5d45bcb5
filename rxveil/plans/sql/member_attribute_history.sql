WITH records AS (
    SELECT member_id, member_token, NULL::TIMESTAMP AS since,
           struct_pack(age_group, county, state, risk_score, chronic_condition_flag) AS content
    FROM named_members
    UNION ALL
    SELECT member_id, member_token, changed_at,
           if(change_type = 'delete', NULL,
              struct_pack(age_group, county, state, risk_score, chronic_condition_flag))
    FROM typed_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY member_id, changed_at)
), turning_points AS (
    SELECT * FROM records
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY member_id ORDER BY since NULLS FIRST
    )
)
SELECT member_token, (count(content) OVER in_order)::INT AS version, content.*, since AS valid_from,
       lead(since) OVER in_order AS valid_to
FROM turning_points
WINDOW in_order AS (PARTITION BY member_id ORDER BY since NULLS FIRST)
QUALIFY content IS NOT NULL
