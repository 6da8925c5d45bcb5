SELECT plan_name, plan_type,
       row_number() OVER (whole_plan ORDER BY spend DESC, drug_class)::INT AS position,
       drug_class, claim_count, spend::DECIMAL(28, 2) AS total_spend,
       CASE WHEN sum(spend) OVER whole_plan > 0 THEN spend / sum(spend) OVER whole_plan END
           AS spend_share
FROM (
    SELECT plan_name, plan_type, drug_class, count(*) AS claim_count, sum(paid_amount) AS spend
    FROM planned_claims GROUP BY ALL
)
WINDOW whole_plan AS (PARTITION BY plan_name, plan_type)
QUALIFY position <= 3
