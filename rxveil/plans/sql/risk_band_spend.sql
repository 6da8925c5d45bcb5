SELECT least(greatest(floor(risk_score::DECIMAL(28, 6) * 10), 0), 9)::INT AS risk_band,
       chronic_condition_flag, count(*) AS member_count,
       count(*) FILTER (claims > 0) AS members_with_claims,
       sum(spend)::DECIMAL(28, 2) AS total_spend, sum(spend)::DOUBLE / count(*) AS avg_spend,
       list(spend ORDER BY spend)[(count(*) + 1) // 2]::DECIMAL(28, 2) AS median_spend
FROM (
    SELECT member_id, risk_score, chronic_condition_flag, count(paid_amount) AS claims,
           coalesce(sum(paid_amount), 0) AS spend
    FROM named_members LEFT JOIN kept_claims USING (member_id) GROUP BY ALL
)
GROUP BY 1, 2
