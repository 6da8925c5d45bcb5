SELECT claim_month, lag_months, claim_count, spend::DECIMAL(28, 2) AS total_spend,
       (sum(spend) OVER (whole ORDER BY lag_months))::DECIMAL(28, 2) AS cumulative_spend,
       sum(claim_count) OVER (whole ORDER BY lag_months) / sum(claim_count) OVER whole AS completion
FROM (
    SELECT claim_month, date_diff('month', claim_date, received_at::DATE)::INT AS lag_months,
           count(*) AS claim_count, sum(paid_amount) AS spend
    FROM kept_claims GROUP BY ALL
)
WINDOW whole AS (PARTITION BY claim_month)
