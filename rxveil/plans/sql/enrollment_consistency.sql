WITH named AS (SELECT * FROM kept_enrollment WHERE member_token IS NOT NULL)
SELECT row_no, 'ends_before_start' AS problem, member_token
FROM named WHERE termination_date < effective_date
UNION ALL
SELECT row_no, 'active_but_ended', member_token
FROM named WHERE status = 'Active' AND termination_date < DATE '2025-12-31'
UNION ALL
SELECT row_no, 'terminated_without_end', member_token
FROM named WHERE status = 'Terminated' AND termination_date IS NULL
UNION ALL
SELECT DISTINCT a.row_no, 'overlap', a.member_token
FROM named AS a JOIN named AS b ON a.member_id = b.member_id AND a.row_no <> b.row_no
WHERE greatest(a.effective_date, b.effective_date) <= least(a.last_day, b.last_day)
