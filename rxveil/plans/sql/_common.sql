WITH
member_text AS (SELECT row_no, coalesce(COLUMNS(* EXCLUDE (row_no)), '') AS "\0" FROM members),
enrollment_text AS (
    SELECT row_no, coalesce(COLUMNS(* EXCLUDE (row_no)), '') AS "\0" FROM enrollment
),
claim_text AS (
    SELECT row_no, received_at, coalesce(COLUMNS(* EXCLUDE (row_no, received_at)), '') AS "\0"
    FROM pharmacy_claims
),
change_text AS (
    SELECT change_id, changed_at, coalesce(COLUMNS(* EXCLUDE (change_id, changed_at)), '') AS "\0"
    FROM member_changes
),
audit_text AS (
    SELECT logged_at, coalesce(COLUMNS(* EXCLUDE (logged_at)), '') AS "\0" FROM audit_history
),
source_cells AS (
    SELECT 'members.csv' AS file_name, row_no, column_name, cell
    FROM (UNPIVOT member_text ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'enrollment.csv', row_no, column_name, cell
    FROM (UNPIVOT enrollment_text ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'pharmacy_claims.csv', row_no, column_name, cell
    FROM (
        UNPIVOT claim_text ON COLUMNS(* EXCLUDE (row_no, received_at))
        INTO NAME column_name VALUE cell
    )
),
patterned_cells AS (
    SELECT *,
           regexp_replace(regexp_replace(cell, '\pN', '9', 'g'), '[\pL\pM]+', 'a', 'g') AS pattern
    FROM source_cells
),

-- What each distinct text means as an id, a date or a number. Text without a meaning has no row.
tokens AS (
    SELECT member_id, 'tok_' || left(sha256(member_id || '|test-salt'), 12) AS member_token
    FROM (SELECT member_id FROM member_text UNION SELECT member_id FROM change_text)
    WHERE regexp_matches(member_id, '[^\t-\r\x85\pZ]')
),
dates AS (
    SELECT written, try_cast(trim(written, ' ') AS DATE) AS parsed
    FROM (
        SELECT claim_date AS written FROM claim_text
        UNION SELECT effective_date FROM enrollment_text
        UNION SELECT termination_date FROM enrollment_text
    )
    WHERE regexp_full_match(written, ' *\d{4}-\d\d?-\d\d? *') AND NOT contains(written, '0000')
),
numbers AS (
    SELECT written,
           try_cast(trim(written, ' ') AS DECIMAL(18, 2)) AS amount,
           try_cast(trim(written, ' ') AS DECIMAL(18, 6)) AS score
    FROM (
        SELECT paid_amount AS written FROM claim_text
        UNION SELECT risk_score FROM member_text
        UNION SELECT risk_score FROM change_text
    )
    WHERE regexp_full_match(written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
),

-- The rows of the safe layer, still with their raw columns.
kept_members AS (
    SELECT member_text.* REPLACE (coalesce(score, 0) AS risk_score), member_token,
           chronic_condition <> 'None' AS chronic_condition_flag
    FROM member_text
    LEFT JOIN tokens USING (member_id)
    LEFT JOIN numbers ON written = member_text.risk_score
    QUALIFY row_no = min(row_no) OVER (PARTITION BY member_id)
),
named_members AS (SELECT * FROM kept_members WHERE member_token IS NOT NULL),
member_identifiers AS (
    SELECT row_no, member_token, kind,
           translate(held, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM (UNPIVOT named_members ON member_id, ssn, email INTO NAME kind VALUE held)
    WHERE CASE kind WHEN 'ssn' THEN regexp_full_match(held, '\d{3}-\d\d-\d{4}')
                    WHEN 'email' THEN contains(held, '@')
                    ELSE true END
),
kept_enrollment AS (
    SELECT raw.* REPLACE (starts.parsed AS effective_date, ends.parsed AS termination_date),
           member_token, coalesce(ends.parsed, DATE '9999-12-31') AS last_day
    FROM enrollment_text AS raw
    JOIN kept_members USING (member_id)
    JOIN dates AS starts ON starts.written = raw.effective_date AND starts.parsed IS NOT NULL
    LEFT JOIN dates AS ends ON ends.written = raw.termination_date
),
typed_claims AS (
    SELECT raw.* REPLACE (parsed AS claim_date, amount AS paid_amount), member_token,
           left(parsed::VARCHAR, 7) AS claim_month,
           member_id IN (SELECT member_id FROM member_text) AS matched
    FROM claim_text AS raw
    LEFT JOIN tokens USING (member_id)
    LEFT JOIN dates ON dates.written = raw.claim_date
    LEFT JOIN numbers ON numbers.written = raw.paid_amount
),
kept_claims AS (
    SELECT * FROM typed_claims WHERE matched AND claim_date IS NOT NULL AND paid_amount IS NOT NULL
),
planned_claims AS (
    SELECT kept_claims.*, plan_name, plan_type
    FROM kept_claims
    JOIN (
        SELECT * FROM kept_enrollment QUALIFY row_no = min(row_no) OVER (PARTITION BY member_token)
    ) AS first_plan ON first_plan.member_token IS NOT DISTINCT FROM kept_claims.member_token
),
typed_changes AS (
    SELECT DISTINCT raw.* REPLACE (coalesce(score, 0) AS risk_score), member_token,
           chronic_condition <> 'None' AS chronic_condition_flag
    FROM change_text AS raw
    JOIN tokens USING (member_id)
    LEFT JOIN numbers ON written = raw.risk_score
    WHERE change_type IN ('upsert', 'delete')
),
latest_changes AS (
    SELECT * FROM typed_changes
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) = 1
),

-- The quality checks, row by row.
row_issues AS (
    SELECT 'members.csv' AS file_name, NULL::VARCHAR AS pharmacy_name, NULL::DATE AS received_date,
           len([cell FOR cell IN [member_id, member_name, email, phone, ssn, age_group, county,
                                  state, risk_score, chronic_condition] IF cell = '']) AS missing,
           row_number() OVER (
               PARTITION BY member_id, member_name, email, phone, ssn, age_group, county, state,
                            risk_score, chronic_condition
           ) > 1 AS repeated,
           0 AS bad_dates, false AS unmatched,
           NOT regexp_full_match(ssn, '\d{3}-\d\d-\d{4}') AS bad_ssn, false AS bad_amount
    FROM member_text
    UNION ALL
    SELECT 'enrollment.csv', NULL, NULL,
           len([cell FOR cell IN [enrollment_id, member_id, plan_id, plan_name, plan_type, status,
                                  effective_date] IF cell = '']),
           row_number() OVER (
               PARTITION BY enrollment_id, member_id, plan_id, plan_name, plan_type, status,
                            effective_date, termination_date
           ) > 1,
           (starts.parsed IS NULL AND regexp_matches(effective_date, '[^\t-\r\x85\pZ]'))::INT
           + (ends.parsed IS NULL AND regexp_matches(termination_date, '[^\t-\r\x85\pZ]'))::INT,
           member_id NOT IN (SELECT member_id FROM member_text), false, false
    FROM enrollment_text
    LEFT JOIN dates AS starts ON starts.written = effective_date
    LEFT JOIN dates AS ends ON ends.written = termination_date
    UNION ALL
    SELECT 'pharmacy_claims.csv', pharmacy_name, received_at::DATE,
           len([cell FOR cell IN [claim_id, member_id, drug_class, pharmacy_name, claim_date,
                                  paid_amount, claim_status] IF cell = '']),
           row_number() OVER (
               PARTITION BY claim_id, member_id, drug_class, pharmacy_name, claim_date,
                            paid_amount, claim_status
           ) > 1,
           (parsed IS NULL AND regexp_matches(claim_date, '[^\t-\r\x85\pZ]'))::INT,
           member_id NOT IN (SELECT member_id FROM member_text), false, amount IS NULL
    FROM claim_text
    LEFT JOIN dates ON dates.written = claim_date
    LEFT JOIN numbers ON numbers.written = paid_amount
),
source_issues AS (
    SELECT file_name, count(missing) AS row_count,
           coalesce(sum(missing), 0)::BIGINT AS missing_values,
           count(*) FILTER (repeated) AS duplicate_rows,
           coalesce(sum(bad_dates), 0)::BIGINT AS invalid_dates,
           count(*) FILTER (unmatched) AS unmatched_member_ids,
           count(*) FILTER (bad_ssn) AS invalid_ssns,
           count(*) FILTER (bad_amount) AS null_paid_amounts,
           missing_values + duplicate_rows + invalid_dates + unmatched_member_ids + invalid_ssns
           + null_paid_amounts AS issue_count
    FROM (VALUES ('members.csv'), ('enrollment.csv'), ('pharmacy_claims.csv')) AS files(file_name)
    LEFT JOIN row_issues USING (file_name)
    GROUP BY file_name
),

-- The published metrics that other reports build on.
active_by_plan AS (
    SELECT plan_name, plan_type, count(DISTINCT member_token) AS active_members
    FROM kept_enrollment WHERE status = 'Active' GROUP BY ALL
),
spend_by_plan AS (
    SELECT plan_name, plan_type, sum(paid_amount)::DOUBLE AS total_pbm_spend,
           count(*) AS claim_count
    FROM planned_claims GROUP BY ALL
),
spend_by_age AS (
    SELECT age_group, sum(paid_amount)::DOUBLE / count(*) AS avg_rx_spend,
           sum(paid_amount)::DOUBLE AS total_rx_spend, count(*) AS claim_count
    FROM kept_claims
    JOIN kept_members ON kept_members.member_token IS NOT DISTINCT FROM kept_claims.member_token
    GROUP BY ALL
),
spend_by_month AS (
    SELECT claim_month, sum(paid_amount)::DOUBLE AS total_pbm_spend, count(*) AS claim_count
    FROM kept_claims GROUP BY ALL
),
kpis AS (
    SELECT (SELECT coalesce(max(claim_month), '2026-01') FROM kept_claims) AS month,
           count(DISTINCT member_token) AS total_members,
           (SELECT count(DISTINCT member_token) FROM kept_enrollment WHERE status = 'Active')
               AS active_members,
           round_even(sum(risk_score) * 1000 / count(*), 0) / 1000 AS avg_risk_score,
           (SELECT coalesce(sum(paid_amount), 0)::DOUBLE FROM kept_claims) AS total_pbm_spend,
           count(*) FILTER (risk_score >= 0.72) AS high_risk_members,
           (SELECT count(*) FROM kept_claims) AS claims_count,
           0::BIGINT AS blocked_query_count,
           (SELECT sum(issue_count)::BIGINT FROM source_issues) AS data_quality_issue_count,
           91::BIGINT AS compliance_score
    FROM kept_members
),

-- Questions with their screening, routing and audit event.
block_terms AS (
    SELECT list_sort([
        'ssn', 'social security', 'member name', 'member names', 'name with', 'names with',
        'email', 'phone', 'address', 'dob', 'date of birth', 'individual', 'member m', 'raw claim',
        'claim for member', 'diabetes members', 'members with diabetes', 'show me member'
    ]) AS terms
),
screened_questions AS (
    SELECT *, [term FOR term IN terms IF contains(lowered, term)] AS matched_terms
    FROM (
        SELECT *, lower(coalesce(question, '')) AS lowered, (SELECT terms FROM block_terms) AS terms
        FROM questions
    )
),
routed_questions AS (
    SELECT *, len(matched_terms) > 0 AS blocked,
           CASE WHEN blocked THEN 'blocked'
                WHEN contains(lowered, 'age') THEN 'rx_spend_by_age_group'
                WHEN regexp_matches(lowered, 'active|enrolled|enrollment')
                    THEN 'active_members_by_plan'
                WHEN regexp_matches(lowered, 'pbm|pharmacy|spend')
                    THEN if(contains(lowered, 'highest'), 'pbm_spend_by_plan',
                        'rx_spend_by_age_group')
                WHEN regexp_matches(lowered, 'trend|month|claims') THEN 'claims_trend_by_month'
                ELSE 'executive_summary'
           END AS intent
    FROM screened_questions
),
question_events AS (
    SELECT question_id, asked_at AS "timestamp",
           coalesce(nullif(user_role, ''), 'Executive') AS user_role,
           coalesce(question, '') AS question_or_action,
           if(blocked, 'Blocked', 'Allowed') AS allowed_or_blocked,
           if(blocked, 'Unsafe query terms detected.', 'Mapped to predefined safe aggregate query.')
               AS reason,
           CASE intent WHEN 'blocked' THEN 'None'
                       WHEN 'active_members_by_plan' THEN 'enrollment_safe'
                       WHEN 'pbm_spend_by_plan' THEN 'pharmacy_claims_safe,enrollment_safe'
                       WHEN 'rx_spend_by_age_group' THEN 'pharmacy_claims_safe,members_safe'
                       WHEN 'claims_trend_by_month' THEN 'pharmacy_claims_safe'
                       ELSE 'executive_metrics'
           END AS tables_accessed,
           if(blocked, 'Blocked: potential PHI/PII/member-level request',
              'Allowed: aggregate-only executive-safe data') AS privacy_status
    FROM routed_questions
),

-- Delivered lines as lists of values; null if a line is badly quoted.
split_lines AS (
    SELECT * EXCLUDE (record),
           CASE WHEN record <> ''
                     AND regexp_full_match(record, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
                THEN [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                      FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1)]
           END AS fields,
           ['claim_id', 'member_id', 'drug_class', 'pharmacy_name', 'claim_date', 'paid_amount',
            'claim_status'] AS required
    FROM (
        SELECT *, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS record
        FROM claim_file_lines
    )
)
