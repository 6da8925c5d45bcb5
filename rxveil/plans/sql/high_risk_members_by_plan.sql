SELECT plan_name, count(*) FILTER (risk_score >= 0.72) AS high_risk_members,
       sum(risk_score)::DOUBLE / count(*) AS avg_risk_score
FROM kept_enrollment
JOIN kept_members ON kept_members.member_token IS NOT DISTINCT FROM kept_enrollment.member_token
GROUP BY plan_name
