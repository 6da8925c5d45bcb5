SELECT enrollment_id, kept_enrollment.member_token, plan_id, plan_name, plan_type, status,
       effective_date, termination_date, risk_score, risk_score >= 0.72 AS high_risk
FROM kept_enrollment
JOIN kept_members ON kept_members.member_token IS NOT DISTINCT FROM kept_enrollment.member_token
