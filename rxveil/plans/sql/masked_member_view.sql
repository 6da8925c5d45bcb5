SELECT row_no, member_token,
       CASE len(words) WHEN 0 THEN ''
                       WHEN 1 THEN left(words[1], 1) || '***'
                       ELSE left(words[1], 1) || '*** ' || left(words[-1], 1) || '***'
       END AS member_name,
       if(contains(email, '@'), 'm***@' || string_split(email, '@')[-1], '') AS email,
       if(length(digits) < 4, '***', '***-***-' || right(digits, 4)) AS phone,
       age_group, county
FROM (
    SELECT *, regexp_extract_all(member_name, '[^\t-\r\x85\pZ]+') AS words,
           regexp_replace(phone, '\D', '', 'g') AS digits
    FROM member_text LEFT JOIN tokens USING (member_id)
)
