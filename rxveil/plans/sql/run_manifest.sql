SELECT '2026-01-01T00:00:00' AS generated_at,
       {'members': (SELECT count(*) FROM members),
        'enrollment': (SELECT count(*) FROM enrollment),
        'pharmacy_claims': (SELECT count(*) FROM pharmacy_claims)} AS raw_files,
       {'members_safe': (SELECT count(*) FROM kept_members),
        'enrollment_safe': (SELECT count(*) FROM kept_enrollment),
        'pharmacy_claims_safe': (SELECT count(*) FROM kept_claims)} AS safe_tables,
       {'tokenized_member_id': true,
        'masked_columns': ['member_name', 'email', 'phone'],
        'blocked_columns': ['ssn'],
        'aggregate_only_columns': ['chronic_condition', 'drug_class'],
        'ai_allowed_tables': ['executive_metrics', 'active_members_by_plan', 'pbm_spend_by_plan',
                              'rx_spend_by_age_group', 'claims_trend_by_month']} AS controls
