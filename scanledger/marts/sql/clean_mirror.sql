SELECT feed, accession_number, created_at, ended_at, status, action_code, reading_type_code, cito,
    trim(regexp_replace(replace(comments, '"', ''), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS comments
FROM study_tasks
WHERE feed IN ('hold', 'queue')
