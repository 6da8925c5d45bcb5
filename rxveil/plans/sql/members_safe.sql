SELECT member_token, age_group, county, state, risk_score, chronic_condition_flag FROM kept_members
