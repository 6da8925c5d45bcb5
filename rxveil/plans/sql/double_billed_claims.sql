SELECT min(row_no) AS first_row_no, member_token, claim_month, paid_amount,
       list_sort(list(DISTINCT claim_id)) AS claim_ids,
       (paid_amount * (count(DISTINCT claim_id) - 1))::DECIMAL(28, 2) AS excess_paid
FROM kept_claims
WHERE claim_status = 'Paid' AND paid_amount > 0 AND member_token IS NOT NULL
  AND regexp_matches(claim_id, '[^\t-\r\x85\pZ]')
  AND claim_id NOT IN (SELECT claim_id FROM claim_text WHERE claim_status = 'Reversed')
GROUP BY member_id, member_token, pharmacy_name, drug_class, claim_date, claim_month, paid_amount
HAVING count(DISTINCT claim_id) > 1
