SELECT row_no, claim_id,
       [name FOR name IN [if(parsed IS NULL, 'claim_date', ''),
                          if(amount IS NULL, 'paid_amount', '')] IF name <> ''] AS repaired_columns,
       left(coalesce(parsed, other_date)::VARCHAR, 7) AS claim_month,
       coalesce(amount, other_amount) AS paid_amount
FROM (
    SELECT *, regexp_replace(regexp_replace(trim(paid_amount, ' '), '^\((.*)\)$', '-\1'),
                             '^(-?)\$', '\1') AS bare,
           try_cast(CASE
               WHEN regexp_full_match(bare, '-?\d+,\d\d') THEN replace(bare, ',', '.')
               WHEN regexp_full_match(bare, '-?\d{1,3}(,\d{3})+\.\d\d') THEN replace(bare, ',', '')
               WHEN regexp_full_match(bare, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN bare
           END AS DECIMAL(18, 2)) AS other_amount,
           CASE WHEN regexp_full_match(
               claim_date, ' *(\d\d/\d\d/\d{4}|\d{8}|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) *'
           ) THEN try_strptime(claim_date, ['%m/%d/%Y', '%Y%m%d', '%Y-%m-%d %H:%M:%S'])::DATE
           END AS other_date
    FROM claim_text
    LEFT JOIN dates ON dates.written = claim_date
    LEFT JOIN numbers ON numbers.written = paid_amount
)
WHERE (parsed IS NULL OR amount IS NULL)
  AND coalesce(parsed, other_date) IS NOT NULL AND coalesce(amount, other_amount) IS NOT NULL
