SELECT token_length, coalesce(sum(holders), 0)::BIGINT AS member_count,
       count(holders) AS token_count,
       coalesce(sum(holders) FILTER (holders > 1), 0)::BIGINT AS colliding_members,
       coalesce(sum(holders * (holders - 1) // 2), 0)::BIGINT AS colliding_pairs
FROM (SELECT unnest([4, 6, 8, 12, 16, 64]) AS token_length)
LEFT JOIN (
    SELECT token_length, count(*) AS holders
    FROM (SELECT member_id, unnest([4, 6, 8, 12, 16, 64]) AS token_length FROM named_members)
    GROUP BY token_length, left(sha256(member_id || '|test-salt'), token_length)
) USING (token_length)
GROUP BY token_length
