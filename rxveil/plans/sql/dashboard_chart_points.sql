SELECT 'active_members_by_plan' AS chart, plan_name AS label, plan_type, 'active_members' AS series,
       active_members::DOUBLE AS value
FROM active_by_plan
UNION ALL
SELECT 'pbm_spend_by_plan', plan_name, plan_type, 'total_pbm_spend', total_pbm_spend
FROM spend_by_plan
UNION ALL
SELECT 'rx_spend_by_age_group', age_group, NULL, 'avg_rx_spend', avg_rx_spend FROM spend_by_age
UNION ALL
SELECT 'claims_trend_by_month', claim_month, NULL, unnest(['total_pbm_spend', 'claim_count']),
       unnest([total_pbm_spend, claim_count])
FROM spend_by_month
