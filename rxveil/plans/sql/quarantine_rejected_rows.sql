SELECT file_name, row_no, [reason FOR reason IN candidates IF reason <> ''] AS reasons
FROM (
    SELECT 'members.csv' AS file_name, row_no,
           [if(row_no > min(row_no) OVER (PARTITION BY member_id), 'repeated_member_id', '')]
               AS candidates
    FROM member_text
    UNION ALL
    SELECT 'enrollment.csv', row_no,
           [if(member_id IN (SELECT member_id FROM member_text), '', 'unmatched_member_id'),
            if(parsed IS NULL, 'bad_date', '')]
    FROM enrollment_text LEFT JOIN dates ON written = effective_date
    UNION ALL
    SELECT 'pharmacy_claims.csv', row_no,
           [if(matched, '', 'unmatched_member_id'), if(claim_date IS NULL, 'bad_date', ''),
            if(paid_amount IS NULL, 'bad_amount', '')]
    FROM typed_claims
)
WHERE list_max(candidates) <> ''
