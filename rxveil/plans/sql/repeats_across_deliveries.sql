WITH sent AS (
    SELECT year(received_at) || '-H' || (month(received_at) + 5) // 6 AS delivery,
           [claim_id, member_id, drug_class, pharmacy_name, claim_date, paid_amount, claim_status]
               AS record,
           count(*) AS copies
    FROM claim_text GROUP BY ALL
)
SELECT delivery, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeats_within,
       count(*) FILTER (delivery > earliest) AS sent_before,
       count(*) FILTER (delivery = earliest) AS new_records
FROM (SELECT *, min(delivery) OVER (PARTITION BY record) AS earliest FROM sent)
GROUP BY delivery
