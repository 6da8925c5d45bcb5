SELECT plan_name IS NOT NULL AS covered, coalesce(plan_name, '') AS plan_name,
       coalesce(plan_type, '') AS plan_type, count(*) AS claim_count,
       count(DISTINCT member_id) AS member_count, sum(paid_amount)::DECIMAL(28, 2) AS total_spend
FROM (
    SELECT claim.member_id, paid_amount, plan_name, plan_type
    FROM kept_claims AS claim
    LEFT JOIN kept_enrollment AS period
        ON period.member_id = claim.member_id AND claim_date BETWEEN effective_date AND last_day
    WHERE claim.member_token IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY claim.row_no ORDER BY effective_date DESC, period.row_no
    ) = 1
)
GROUP BY 1, 2, 3
