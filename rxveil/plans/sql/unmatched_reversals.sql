WITH named AS (SELECT * FROM kept_claims WHERE regexp_matches(claim_id, '[^\t-\r\x85\pZ]'))
SELECT min(row_no) AS first_row_no, claim_id, member_token, abs(paid_amount) AS reversed_amount,
       count(*) AS reversal_rows,
       if(claim_id IN (SELECT claim_id FROM named WHERE claim_status = 'Paid'),
          'differs_from_payment', 'never_paid') AS problem
FROM named AS reversal
WHERE claim_status = 'Reversed' AND NOT EXISTS (
    SELECT 1 FROM named
    WHERE claim_status = 'Paid' AND claim_id = reversal.claim_id
      AND member_id = reversal.member_id AND abs(paid_amount) = abs(reversal.paid_amount)
)
GROUP BY claim_id, member_id, member_token, reversed_amount
