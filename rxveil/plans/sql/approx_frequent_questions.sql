SELECT wording, count(*) AS approx_count
FROM (
    SELECT trim(regexp_replace(lowered, '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS wording
    FROM routed_questions WHERE NOT blocked
)
WHERE wording <> ''
GROUP BY wording
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
