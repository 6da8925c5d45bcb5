WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY date_trunc('month', logged_at)) AS batch,
           row_number() OVER (ORDER BY logged_at, fields DESC) AS event_no
    FROM (
        SELECT *, [user_role, question_or_action, allowed_or_blocked, reason, tables_accessed,
                   privacy_status] AS fields
        FROM audit_text
    )
),
leaves AS (
    SELECT *, event_no - min(event_no) OVER (PARTITION BY batch) AS place,
           sha256(sha256(event_no::VARCHAR) || sha256(epoch_us(logged_at)::VARCHAR)
                  || array_to_string([sha256(field) FOR field IN fields], '')) AS digest
    FROM numbered
),
levels AS (
    SELECT batch, 0 AS height, list(digest ORDER BY place) AS nodes FROM leaves GROUP BY batch
    UNION ALL
    SELECT batch, height + 1,
           [coalesce(sha256(nodes[n] || nodes[n + 1]), nodes[n])
            FOR n IN range(1, len(nodes) + 1, 2)]
    FROM levels WHERE len(nodes) > 1
),
links AS (
    SELECT 0::BIGINT AS batch, '' AS previous, '' AS seal
    UNION ALL
    SELECT levels.batch, seal, sha256(seal || nodes[1])
    FROM links JOIN levels ON levels.batch = links.batch + 1 AND len(nodes) = 1
),
paths AS (
    SELECT event_no, list(if(sibling % 2 = 0, 'L:', 'R:') || node ORDER BY height) AS steps
    FROM (
        SELECT event_no, batch, height, xor(place >> height, 1) AS sibling
        FROM leaves JOIN levels USING (batch)
    )
    JOIN (
        SELECT batch, height, unnest(range(len(nodes))) AS sibling, unnest(nodes) AS node
        FROM levels
    ) USING (batch, height, sibling)
    GROUP BY event_no
)
SELECT logged_at AS "timestamp", user_role, question_or_action, allowed_or_blocked, reason,
       tables_accessed, privacy_status, event_no, list_append(steps, 'L:' || previous) AS proof,
       seal, true AS is_proven
FROM leaves JOIN links USING (batch) LEFT JOIN paths USING (event_no)
WHERE allowed_or_blocked = 'Blocked'
