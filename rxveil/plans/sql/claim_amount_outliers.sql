WITH paid AS (SELECT * FROM kept_claims WHERE claim_status = 'Paid')
SELECT row_no, claim_id, drug_class, paid_amount, (4 * q3 - 3 * q1)::DECIMAL(28, 2) AS upper_fence
FROM paid
JOIN (
    SELECT drug_class, amounts[(len(amounts) + 3) // 4] AS q1,
           amounts[(3 * len(amounts) + 3) // 4] AS q3
    FROM (
        SELECT drug_class, list_sort(list(paid_amount::DECIMAL(28, 2))) AS amounts
        FROM paid GROUP BY drug_class
    )
) USING (drug_class)
WHERE paid_amount > upper_fence
