SELECT claim_id, member_token, drug_class AS drug_class_category, claim_month, paid_amount,
       claim_status, received_at, count(*) OVER (PARTITION BY claim_id) AS message_count,
       if(claim_status = 'Paid', paid_amount, 0) AS net_paid
FROM kept_claims
WHERE regexp_matches(claim_id, '[^\t-\r\x85\pZ]')
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC, row_no DESC) = 1
