WITH member_months AS (
    SELECT claim_month, member_id, plan_name, plan_type
    FROM spend_by_month
    JOIN kept_enrollment ON (claim_month || '-01')::DATE BETWEEN effective_date AND last_day
    WHERE member_token IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY claim_month, member_id ORDER BY effective_date DESC, row_no
    ) = 1
),
sizes AS (
    SELECT plan_name, plan_type, count(*) FILTER (claim_month LIKE '2024%') AS m0,
           count(*) FILTER (claim_month LIKE '2025%') AS m1
    FROM member_months GROUP BY ALL
),
cents AS (
    SELECT plan_name, plan_type, drug_class,
           count(*) FILTER (year(claim_date) = 2024) AS c0,
           count(*) FILTER (year(claim_date) = 2025) AS c1,
           (100 * coalesce(sum(paid_amount) FILTER (year(claim_date) = 2024), 0))::HUGEINT AS s0,
           (100 * coalesce(sum(paid_amount) FILTER (year(claim_date) = 2025), 0))::HUGEINT AS s1
    FROM member_months JOIN kept_claims USING (claim_month, member_id)
    WHERE year(claim_date) IN (2024, 2025) GROUP BY ALL
),
effects AS (
    SELECT *, s0 * (m1 - m0) AS grown, s1 * c0 - c1 * s0 AS dearer,
           if(c0 = 0, 0, sign(grown) * ((2 * abs(grown) + m0) // (2 * m0))) AS membership,
           if(c0 = 0, 0, sign(dearer) * ((2 * abs(dearer) + c0) // (2 * c0))) AS price
    FROM cents JOIN sizes USING (plan_name, plan_type)
)
SELECT plan_name, plan_type, drug_class,
       m0 AS base_member_months, c0 AS base_claims, (0.01 * s0)::DECIMAL(28, 2) AS base_spend,
       m1 AS member_months, c1 AS claim_count, (0.01 * s1)::DECIMAL(28, 2) AS total_spend,
       (0.01 * membership)::DECIMAL(28, 2) AS membership_effect,
       (0.01 * (s1 - s0 - membership - price))::DECIMAL(28, 2) AS use_effect,
       (0.01 * price)::DECIMAL(28, 2) AS price_effect
FROM effects
