WITH periods AS (
    SELECT * FROM kept_enrollment WHERE member_token IS NOT NULL AND effective_date <= last_day
), openings AS (
    SELECT DISTINCT member_token, effective_date AS span_start FROM periods AS this
    WHERE NOT EXISTS (
        SELECT 1 FROM periods
        WHERE member_token = this.member_token
          AND this.effective_date - 1 BETWEEN effective_date AND last_day
    )
)
SELECT periods.member_token, span_start, nullif(max(last_day), DATE '9999-12-31') AS span_end,
       count(*) AS enrollment_rows,
       (span_start - lag(max(last_day)) OVER in_order - 1)::INT AS gap_days
FROM periods
ASOF JOIN openings ON openings.member_token = periods.member_token AND effective_date >= span_start
GROUP BY periods.member_token, span_start
WINDOW in_order AS (PARTITION BY periods.member_token ORDER BY span_start)
