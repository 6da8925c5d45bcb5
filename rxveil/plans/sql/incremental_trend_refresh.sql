SELECT claim_month, sum(paid_amount)::DECIMAL(28, 2) AS total_pbm_spend, count(*) AS claim_count,
       coalesce(sum(paid_amount) FILTER (is_new), 0)::DECIMAL(28, 2) AS added_spend,
       count(*) FILTER (is_new) AS added_claims,
       CASE added_claims WHEN 0 THEN 'unchanged' WHEN claim_count THEN 'new' ELSE 'restated' END
           AS change
FROM (SELECT *, received_at >= TIMESTAMP '2025-12-01' AS is_new FROM kept_claims)
GROUP BY claim_month
