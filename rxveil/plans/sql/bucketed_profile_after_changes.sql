WITH changed_members AS (
    SELECT member_id, member_token, age_group, risk_score
    FROM latest_changes WHERE change_type = 'upsert'
    UNION ALL
    SELECT member_id, member_token, age_group, risk_score
    FROM kept_members WHERE member_id NOT IN (SELECT member_id FROM latest_changes)
),
enrolled AS (
    SELECT row_no, member_token AS token, plan_name, plan_type
    FROM enrollment_text
    JOIN changed_members USING (member_id)
    JOIN dates ON written = effective_date AND parsed IS NOT NULL
),
first_plans AS (SELECT * FROM enrolled QUALIFY row_no = min(row_no) OVER (PARTITION BY token))
SELECT plan_name, plan_type, age_group,
       coalesce(sum(paid_amount), 0)::DECIMAL(28, 2) AS total_spend,
       count(paid_amount) AS claim_count,
       count(*) FILTER (paid_amount IS NULL) AS enrollments,
       count(*) FILTER (paid_amount IS NULL AND risk_score >= 0.72) AS high_risk_enrollments
FROM (
    SELECT token, plan_name, plan_type, paid_amount
    FROM typed_claims JOIN first_plans ON token IS NOT DISTINCT FROM member_token
    WHERE member_id IN (SELECT member_id FROM changed_members)
      AND claim_date IS NOT NULL AND paid_amount IS NOT NULL
    UNION ALL
    SELECT token, plan_name, plan_type, NULL FROM enrolled
)
JOIN changed_members ON member_token IS NOT DISTINCT FROM token
GROUP BY ALL
