WITH by_county AS (
    SELECT *, count(*) OVER (PARTITION BY age_group, state, county) >= 11 AS at_0 FROM named_members
), by_state AS (
    SELECT *, count(*) OVER (PARTITION BY age_group, state, at_0) >= 11 AS at_1 FROM by_county
), by_age AS (
    SELECT *, count(*) OVER (PARTITION BY age_group, at_0 OR at_1) >= 11 AS at_2 FROM by_state
), levelled AS (
    SELECT *, CASE WHEN at_0 THEN 0 WHEN at_1 THEN 1 WHEN at_2 THEN 2 ELSE 3 END AS level
    FROM by_age
)
SELECT level, if(level < 3, age_group, '*') AS age_group, if(level < 2, state, '*') AS state,
       if(level < 1, county, '*') AS county, count(*) AS member_count,
       count(*) FILTER (risk_score >= 0.72) AS high_risk_members,
       sum(risk_score)::DOUBLE / count(*) AS avg_risk_score
FROM levelled
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 11
