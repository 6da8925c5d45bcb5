WITH member_months AS (
    SELECT claim_month, member_id, plan_name, plan_type
    FROM spend_by_month
    JOIN kept_enrollment ON (claim_month || '-01')::DATE BETWEEN effective_date AND last_day
    WHERE member_token IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY claim_month, member_id ORDER BY effective_date DESC, row_no
    ) = 1
),
spent AS (
    SELECT member_months.*, coalesce(sum(paid_amount), 0) AS spend
    FROM member_months LEFT JOIN kept_claims USING (claim_month, member_id) GROUP BY ALL
)
SELECT plan_name, plan_type, count(*) AS member_months, sum(spend)::DECIMAL(28, 2) AS total_spend,
       fsum(usual) AS expected_spend,
       if(expected_spend > 0, total_spend::DOUBLE / expected_spend, NULL) AS spend_ratio
FROM (
    SELECT spent.*, avg(spend) OVER (
        PARTITION BY claim_month, age_group, chronic_condition_flag,
                     least(greatest(floor(risk_score::DECIMAL(28, 6) * 10), 0), 9)
    ) AS usual
    FROM spent JOIN kept_members USING (member_id)
)
GROUP BY 1, 2
