SELECT state, county, drug_class, count(DISTINCT member_id) < 11 AS suppressed,
       if(suppressed, NULL, count(DISTINCT member_id)) AS member_count,
       if(suppressed, NULL, count(*)) AS claim_count,
       if(suppressed, NULL, sum(paid_amount))::DECIMAL(28, 2) AS total_spend
FROM kept_claims JOIN named_members USING (member_id)
GROUP BY state, county, drug_class
