SELECT delivery, row_no, claim_id, member_token, drug_class AS drug_class_category, claim_month,
       paid_amount, claim_status
FROM kept_claims
JOIN (
    SELECT row_no, year(received_at) || if(month(received_at) <= 6, '-H1', '-H2') AS delivery
    FROM claim_text
    QUALIFY row_number() OVER (
        PARTITION BY claim_id, member_id, drug_class, pharmacy_name, claim_date, paid_amount,
                     claim_status
        ORDER BY delivery, row_no
    ) = 1
) USING (row_no)
