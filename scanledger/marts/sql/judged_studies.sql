-- uses: dated_conclusions
WITH studies AS (
    SELECT * FROM dated_conclusions
    WHERE accession_number <> '' AND signed_at IS NOT NULL AND assessment_result_type_code <> 3
    QUALIFY row_number() OVER (
        PARTITION BY accession_number
        ORDER BY signed_at, diagnostic_code, assignment_result_emp_id, study_uid,
            assignment_result_emp_fio, device_type
    ) = 1
)
SELECT studies.*, entry_id,
    regexp_extract(lower(verdict), '^[\s\pZ]*((?:ab)?normal)[\s\pZ]*$', 1) AS doctor_verdict
FROM studies JOIN doctor_verdicts USING (accession_number, signed_at)
QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY entry_id DESC) = 1
    AND doctor_verdict <> ''
