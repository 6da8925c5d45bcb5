SELECT plan_name, plan_type, age_group,
       coalesce(sum(paid_amount), 0)::DECIMAL(28, 2) AS total_spend,
       count(paid_amount) AS claim_count,
       count(*) FILTER (paid_amount IS NULL) AS enrollments,
       count(*) FILTER (paid_amount IS NULL AND risk_score >= 0.72) AS high_risk_enrollments
FROM (
    SELECT member_token AS token, plan_name, plan_type, paid_amount FROM planned_claims
    UNION ALL
    SELECT member_token, plan_name, plan_type, NULL FROM kept_enrollment
)
JOIN kept_members ON member_token IS NOT DISTINCT FROM token
GROUP BY ALL
