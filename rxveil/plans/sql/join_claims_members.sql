SELECT claim_id, kept_claims.member_token, drug_class AS drug_class_category, claim_month,
       paid_amount, claim_status, age_group
FROM kept_claims
JOIN kept_members ON kept_members.member_token IS NOT DISTINCT FROM kept_claims.member_token
