SELECT member_token, age_group, county, state, risk_score, chronic_condition_flag,
       change_id AS last_change_id
FROM latest_changes WHERE change_type = 'upsert'
UNION ALL
SELECT member_token, age_group, county, state, risk_score, chronic_condition_flag, NULL
FROM named_members WHERE member_id NOT IN (SELECT member_id FROM latest_changes)
