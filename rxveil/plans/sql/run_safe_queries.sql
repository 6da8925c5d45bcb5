SELECT 'active_members_by_plan' AS intent,
       row_number() OVER (ORDER BY active_members DESC, plan_name, plan_type) AS position,
       plan_name AS label, plan_type, 'active_members' AS measure, active_members::DOUBLE AS value
FROM active_by_plan
UNION ALL
SELECT 'pbm_spend_by_plan', row_number() OVER (ORDER BY total_pbm_spend DESC, plan_name, plan_type),
       plan_name, plan_type, 'total_pbm_spend', total_pbm_spend
FROM spend_by_plan
UNION ALL
SELECT 'rx_spend_by_age_group', row_number() OVER (ORDER BY age_group), age_group, NULL,
       'avg_rx_spend', avg_rx_spend
FROM spend_by_age
UNION ALL
SELECT 'claims_trend_by_month', row_number() OVER (ORDER BY claim_month), claim_month, NULL,
       unnest(['total_pbm_spend', 'claim_count']), unnest([total_pbm_spend, claim_count])
FROM spend_by_month
UNION ALL
SELECT 'executive_summary', 1, month, NULL,
       unnest(['total_members', 'active_members', 'total_pbm_spend', 'avg_risk_score',
               'high_risk_members', 'compliance_score']),
       unnest([total_members, active_members, total_pbm_spend, avg_risk_score, high_risk_members,
               compliance_score])
FROM kpis
