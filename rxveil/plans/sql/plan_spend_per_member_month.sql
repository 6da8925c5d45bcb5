SELECT claim_month AS month, plan_name, plan_type, count(DISTINCT member_id) AS member_months,
       coalesce(sum(paid_amount), 0)::DECIMAL(28, 2) AS total_spend,
       total_spend::DOUBLE / member_months AS spend_per_member
FROM (
    SELECT claim_month, member_id, plan_name, plan_type
    FROM spend_by_month
    JOIN kept_enrollment ON (claim_month || '-01')::DATE BETWEEN effective_date AND last_day
    WHERE member_token IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY claim_month, member_id ORDER BY effective_date DESC, row_no
    ) = 1
)
LEFT JOIN kept_claims USING (claim_month, member_id)
GROUP BY 1, 2, 3
