WITH days AS (
    SELECT received_at::DATE AS received_date, count(*) AS row_count,
           count(*) FILTER (row_no NOT IN (SELECT row_no FROM kept_claims)) AS rejected_rows
    FROM claim_text GROUP BY 1
)
SELECT *, coalesce(rejected_rows > expected_rejects + 5 * sqrt(expected_rejects + 1), false)
              AS anomalous
FROM (
    SELECT *, (
        SELECT sum(rejected_rows) / sum(row_count) FROM days
        WHERE today.received_date - received_date BETWEEN 1 AND 28
    ) * row_count AS expected_rejects
    FROM days AS today
)
