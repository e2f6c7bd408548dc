SELECT accession_number, min(conduct_date) AS conduct_date, min(device_type) AS device_type,
    date_sub('hour', min(conduct_date), TIMESTAMP '2026-07-01 09:00:00') AS waiting_hours
FROM exams
ANTI JOIN (FROM conclusions WHERE assignment_result_doc_created_date IS NOT NULL)
    USING (accession_number)
WHERE accession_number <> '' AND ae_title IS NOT NULL
    AND conduct_date + INTERVAL 3 HOUR >= '2026-01-01'
GROUP BY accession_number
