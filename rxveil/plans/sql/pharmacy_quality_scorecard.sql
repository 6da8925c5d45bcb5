SELECT pharmacy_name, count(*) AS row_count, sum(missing)::BIGINT AS missing_values,
       count(*) FILTER (repeated) AS duplicate_rows, sum(bad_dates)::BIGINT AS invalid_dates,
       count(*) FILTER (unmatched) AS unmatched_member_ids,
       count(*) FILTER (bad_amount) AS null_paid_amounts,
       missing_values + duplicate_rows + invalid_dates + unmatched_member_ids + null_paid_amounts
           AS issue_count,
       issue_count / row_count AS issues_per_row
FROM row_issues
WHERE file_name = 'pharmacy_claims.csv'
GROUP BY pharmacy_name
