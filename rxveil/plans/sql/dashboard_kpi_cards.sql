SELECT unnest(range(1, 9))::INT AS position,
       unnest(['Total Members', 'Active Members', 'Total PBM Spend', 'Compliance Score',
               'Avg Risk Score', 'High-Risk Members', 'Claims Count', 'Data Quality Issues'])
                   AS label,
       unnest([format('{:,}', total_members), format('{:,}', active_members),
               format('${:,}', round_even(total_pbm_spend, 0)::BIGINT), compliance_score || '/100',
               printf('%.2f', avg_risk_score), format('{:,}', high_risk_members),
               format('{:,}', claims_count), format('{:,}', data_quality_issue_count)]) AS display
FROM kpis
