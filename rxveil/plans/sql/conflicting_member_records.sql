SELECT min(row_no) AS kept_row_no, member_token, count(*) AS row_count,
       count(DISTINCT [member_name, email, phone, ssn, age_group, county, state, risk_score,
                       chronic_condition]) AS version_count,
       differing_columns
FROM member_text
JOIN tokens USING (member_id)
JOIN (
    SELECT member_id, list(column_name ORDER BY column_name) AS differing_columns
    FROM (
        SELECT member_id, column_name
        FROM (
            UNPIVOT member_text ON COLUMNS(* EXCLUDE (row_no, member_id))
            INTO NAME column_name VALUE cell
        )
        GROUP BY ALL HAVING count(DISTINCT cell) > 1
    )
    GROUP BY member_id
) USING (member_id)
GROUP BY member_id, member_token, differing_columns
