SELECT file_name, column_name, data_type, risk_level, action,
       count(*) FILTER (cell <> '') AS filled_cells
FROM source_cells
LEFT JOIN (
    VALUES ('member_id', 'Identifier', 'Medium', 'Tokenize'),
           ('member_name', 'PII', 'High', 'Mask'),
           ('email', 'PII', 'High', 'Mask'),
           ('phone', 'PII', 'High', 'Mask'),
           ('ssn', 'PII', 'Critical', 'Block'),
           ('chronic_condition', 'PHI-like', 'High', 'Aggregate only'),
           ('drug_class', 'PHI-like/PBM', 'High', 'Aggregate only'),
           ('paid_amount', 'Financial/Claim', 'Medium', 'Allow aggregated'),
           ('age_group', 'Demographic', 'Low', 'Allow grouped'),
           ('county', 'Geography', 'Low', 'Allow grouped')
) AS policy(column_name, data_type, risk_level, action) USING (column_name)
GROUP BY ALL
