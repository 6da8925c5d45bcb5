SELECT claim_month, drug_class AS drug_class_category, claim_status, count(*) AS claim_count,
       sum(paid_amount)::DECIMAL(28, 2) AS total_spend
FROM kept_claims WHERE claim_month = '2025-06' GROUP BY ALL
