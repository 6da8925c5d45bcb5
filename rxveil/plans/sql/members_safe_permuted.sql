SELECT CASE WHEN member_token IS NULL THEN NULL
            WHEN number IS NULL THEN 'tok_' || sha256(member_id || '|test-salt')
            ELSE printf('tok_%06x%06x', halves[2], halves[1])
       END AS member_token,
       age_group, county, state, risk_score, chronic_condition_flag
FROM (
    SELECT *,
           try_cast('1' || nullif(regexp_extract(member_id, '^M(\d{1,14})\z', 1), '') AS BIGINT)
               AS number,
           list_reduce(
               [[turn] FOR turn IN range(10)],
               lambda state, turn: [state[2], xor(state[1], ('0x' || sha256(
                   turn[1] || '|' || state[2] || '|test-salt')[3:8])::BIGINT)],
               [number // 16777216, number % 16777216]
           ) AS halves
    FROM kept_members
)
