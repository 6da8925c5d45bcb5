SELECT 'tok_' || left(sha256(member_id || '|next-salt'), 32) AS new_token,
       member_token AS old_token,
       (SELECT count(*) FROM kept_enrollment WHERE member_id = person.member_id) AS enrollment_rows,
       (SELECT count(*) FROM kept_claims WHERE member_id = person.member_id) AS claim_rows
FROM named_members AS person
