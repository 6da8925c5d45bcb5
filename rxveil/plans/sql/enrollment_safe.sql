SELECT enrollment_id, member_token, plan_id, plan_name, plan_type, status, effective_date,
       termination_date
FROM kept_enrollment
