WITH aged AS (
    SELECT *, date_diff('month', claim_date, received_at::DATE) AS lag,
           date_diff('month', claim_date, max(received_at::DATE) OVER ())::INT AS age
    FROM kept_claims
), settled AS (SELECT * FROM aged WHERE age >= 12 AND lag <= 12)
SELECT claim_month, months_elapsed, reported_spend, completion,
       CASE WHEN completion > 0 THEN reported_spend::DOUBLE / completion * (1 - completion) END
           AS outstanding_spend
FROM (
    SELECT *, (
        SELECT coalesce(sum(paid_amount) FILTER (lag <= months_elapsed), 0)::DOUBLE
               / sum(paid_amount)::DOUBLE
        FROM settled HAVING sum(paid_amount) > 0
    ) AS completion
    FROM (
        SELECT claim_month, age AS months_elapsed,
               sum(paid_amount)::DECIMAL(28, 2) AS reported_spend
        FROM aged WHERE age BETWEEN 0 AND 11 GROUP BY ALL
    )
)
