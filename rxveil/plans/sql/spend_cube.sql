SELECT grouping(state, age_group, drug_class, claim_month)::INT AS rolled_up,
       coalesce(state, '*') AS state, coalesce(age_group, '*') AS age_group,
       coalesce(drug_class, '*') AS drug_class, coalesce(claim_month, '*') AS claim_month,
       count(*) AS claim_count,
       count(DISTINCT member_id) FILTER (kept_claims.member_token IS NOT NULL) AS member_count,
       sum(paid_amount)::DECIMAL(28, 2) AS total_spend
FROM kept_claims JOIN kept_members USING (member_id)
GROUP BY CUBE (state, age_group, drug_class, claim_month)
HAVING count(*) > 0
