WITH periods AS (
    SELECT * FROM kept_enrollment WHERE member_token IS NOT NULL AND effective_date <= last_day
), moves AS (
    SELECT DISTINCT member_token, effective_date AS day,
           if(day = min(day) OVER (PARTITION BY member_token), 'new', 'returning') AS move
    FROM periods AS this
    WHERE NOT EXISTS (
        SELECT 1 FROM periods
        WHERE member_token = this.member_token
          AND this.effective_date - 1 BETWEEN effective_date AND last_day
    )
    UNION ALL
    SELECT DISTINCT member_token, last_day, 'leaving'
    FROM periods AS this
    WHERE last_day < DATE '9999-12-31' AND NOT EXISTS (
        SELECT 1 FROM periods
        WHERE member_token = this.member_token
          AND this.last_day + 1 BETWEEN effective_date AND last_day
    )
)
SELECT left(day::VARCHAR, 7) AS month, count(*) FILTER (move = 'new') AS new_members,
       count(*) FILTER (move = 'returning') AS returning_members,
       count(*) FILTER (move = 'leaving') AS leaving_members,
       new_members + returning_members - leaving_members AS net_change
FROM moves
GROUP BY 1
