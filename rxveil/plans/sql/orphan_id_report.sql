SELECT *, (
    SELECT arg_min(known.member_id, row_no) FROM named_members AS known
    WHERE upper(trim(known.member_id, ' ')) = upper(trim(orphans.member_id, ' '))
) AS suggested_member_id
FROM (
    SELECT member_id, count(*) FILTER (NOT is_claim) AS enrollment_rows,
           count(*) FILTER (is_claim) AS claim_rows
    FROM (
        SELECT member_id, false AS is_claim FROM enrollment_text
        UNION ALL SELECT member_id, true FROM claim_text
    )
    WHERE member_id NOT IN (SELECT member_id FROM member_text)
    GROUP BY member_id
) AS orphans
