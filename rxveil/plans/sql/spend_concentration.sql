WITH ranked AS (
    SELECT spend, row_number() OVER costliest AS place, sum(spend) OVER costliest AS so_far,
           sum(spend) OVER () AS overall
    FROM (
        SELECT member_id, coalesce(sum(paid_amount), 0) AS spend
        FROM named_members LEFT JOIN kept_claims USING (member_id) GROUP BY member_id
    )
    WINDOW costliest AS (ORDER BY spend DESC, member_id)
)
SELECT top_percent::INT AS top_percent, place AS member_count,
       so_far::DECIMAL(28, 2) AS total_spend,
       spend::DECIMAL(28, 2) AS lowest_spend,
       CASE WHEN overall > 0 THEN so_far / overall END AS spend_share
FROM range(1, 101) AS percents(top_percent)
JOIN ranked ON place = ((SELECT count(*) FROM ranked) * top_percent + 99) // 100
