SELECT file_name, column_name,
       count(*) FILTER (regexp_matches(cell, '(^|\D)\d{3}-\d\d-\d{4}(\D|$)')) AS ssn_cells,
       count(*) FILTER (regexp_matches(cell, '(^|\D)\d{3}-\d{3}-\d{4}(\D|$)')) AS phone_cells,
       count(*) FILTER (regexp_matches(cell, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'))
           AS email_cells,
       ssn_cells + phone_cells + email_cells > 0 AND column_name IN (
           'age_group', 'county', 'state', 'enrollment_id', 'plan_id', 'plan_name', 'plan_type',
           'status', 'claim_id', 'drug_class', 'claim_status'
       ) AS leak_risk
FROM source_cells
GROUP BY file_name, column_name
