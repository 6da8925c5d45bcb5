SELECT age_group, county, state, count(*) AS member_count,
       count(*) FILTER (chronic_condition_flag) AS chronic_members,
       member_count < 11 AS too_small, chronic_members IN (0, member_count) AS discloses_condition
FROM named_members
GROUP BY age_group, county, state
