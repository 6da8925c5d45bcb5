SELECT claim_month AS month, count(DISTINCT member_id) AS covered_members,
       count(DISTINCT member_id) FILTER (risk_score >= 0.72) AS high_risk_members,
       claims_count, total_pbm_spend,
       (SELECT count(*) FROM audit_history
        WHERE allowed_or_blocked = 'Blocked' AND strftime(logged_at, '%Y-%m') = claim_month)
           AS blocked_query_count
FROM (
    SELECT claim_month, (claim_month || '-01')::DATE AS first_day, count(*) AS claims_count,
           sum(paid_amount)::DECIMAL(28, 2) AS total_pbm_spend
    FROM kept_claims GROUP BY claim_month
)
LEFT JOIN (SELECT * FROM kept_enrollment JOIN named_members USING (member_id))
    ON greatest(effective_date, first_day) <= least(last_day, last_day(first_day))
GROUP BY claim_month, claims_count, total_pbm_spend
