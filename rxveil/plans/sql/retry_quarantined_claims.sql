SELECT row_no,
       CASE WHEN NOT known THEN 'still_unmatched' WHEN usable THEN 'released'
            ELSE 'still_invalid' END AS outcome,
       if(known AND usable, member_token, NULL) AS member_token,
       if(known AND usable, claim_month, NULL) AS claim_month,
       if(known AND usable, paid_amount, NULL) AS paid_amount
FROM (
    SELECT *, claim_date IS NOT NULL AND paid_amount IS NOT NULL AS usable,
           matched
           OR member_id IN (SELECT member_id FROM latest_changes WHERE change_type = 'upsert')
               AS known
    FROM typed_claims
)
WHERE NOT (matched AND usable)
