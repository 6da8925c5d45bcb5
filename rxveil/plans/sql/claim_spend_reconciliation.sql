SELECT stage, count(row_no) AS claim_rows, coalesce(sum(paid_amount), 0)::DECIMAL(28, 2) AS spend
FROM (
    SELECT unnest(['unmatched_member', 'bad_date', 'bad_amount', 'no_enrollment', 'reported'])
           AS stage
)
LEFT JOIN (
    SELECT row_no, paid_amount,
           CASE WHEN NOT matched THEN 'unmatched_member'
                WHEN claim_date IS NULL THEN 'bad_date'
                WHEN paid_amount IS NULL THEN 'bad_amount'
                WHEN row_no IN (SELECT row_no FROM planned_claims) THEN 'reported'
                ELSE 'no_enrollment'
           END AS stage
    FROM typed_claims
) USING (stage)
GROUP BY stage
