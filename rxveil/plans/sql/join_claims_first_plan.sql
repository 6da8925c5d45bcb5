SELECT claim_id, member_token, drug_class AS drug_class_category, claim_month, paid_amount,
       claim_status, plan_name, plan_type
FROM planned_claims
