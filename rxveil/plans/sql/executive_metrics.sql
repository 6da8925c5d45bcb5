SELECT month, total_members, active_members, total_pbm_spend, avg_risk_score, high_risk_members,
       claims_count, blocked_query_count, data_quality_issue_count, compliance_score
FROM kpis
