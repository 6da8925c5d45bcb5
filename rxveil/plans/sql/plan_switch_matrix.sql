SELECT from_plan, to_plan, count(*) AS move_count, count(DISTINCT member_id) AS member_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_plan) AS share_of_moves
FROM (
    SELECT member_id, plan_name AS to_plan,
           lag(plan_name) OVER (PARTITION BY member_id ORDER BY effective_date) AS from_plan
    FROM (
        SELECT * FROM kept_enrollment WHERE member_token IS NOT NULL
        QUALIFY row_no = min(row_no) OVER (PARTITION BY member_id, effective_date)
    )
)
WHERE from_plan IS NOT NULL
GROUP BY from_plan, to_plan
