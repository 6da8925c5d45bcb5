SELECT line_id, file_name, outcome,
       loaded[list_position(names, 'claim_id')] AS claim_id,
       loaded[list_position(names, 'member_id')] AS member_id,
       loaded[list_position(names, 'drug_class')] AS drug_class,
       loaded[list_position(names, 'pharmacy_name')] AS pharmacy_name,
       loaded[list_position(names, 'claim_date')] AS claim_date,
       loaded[list_position(names, 'paid_amount')] AS paid_amount,
       loaded[list_position(names, 'claim_status')] AS claim_status
FROM (
    SELECT *,
           CASE WHEN names IS NULL OR NOT list_has_all(names, required) THEN 'bad_header'
                WHEN len(fields) = len(names) THEN 'loaded'
                ELSE 'malformed'
           END AS outcome,
           if(outcome = 'loaded', fields, NULL) AS loaded
    FROM split_lines
    LEFT JOIN (SELECT file_name, fields AS names FROM split_lines WHERE line_no = 1)
        USING (file_name)
    WHERE line_no <> 1 AND line_text <> ''
)
