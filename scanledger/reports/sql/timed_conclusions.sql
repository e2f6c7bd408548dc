-- uses: dated_conclusions
SELECT *, assignment_result_emp_fio NOT IN ('Test Account', 'Duty Supervisor') AS by_doctor
FROM dated_conclusions
WHERE at_centre AND assignment_status = 'done' AND accession_number <> ''
    AND read_start IS NOT NULL AND signed_at IS NOT NULL
