SELECT drug_class, count(DISTINCT member_id) AS member_count,
       count(DISTINCT member_id) FILTER (gap > 60) AS members_with_lapse,
       count(gap) AS refill_count, count(*) FILTER (gap > 60) AS lapse_count,
       avg(gap) AS avg_gap_days
FROM (
    SELECT *, claim_date - lag(claim_date) OVER therapy AS gap
    FROM (
        SELECT DISTINCT member_id, drug_class, claim_date FROM kept_claims
        WHERE claim_status = 'Paid' AND member_token IS NOT NULL
    )
    WINDOW therapy AS (PARTITION BY member_id, drug_class ORDER BY claim_date)
)
GROUP BY drug_class
