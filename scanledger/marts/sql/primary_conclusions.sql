-- uses: dated_conclusions
SELECT DISTINCT accession_number, study_uid, doc_date,
    date_trunc('second', signed_at + INTERVAL 3 HOUR) AS signed_local, conduct_day,
    date_trunc('second', conduct_date + INTERVAL 3 HOUR) AS conduct_local,
    assignment_result_emp_id, assignment_result_emp_fio, payment_source, device_type,
    diagnostic_name, conduct_mo_name, conduct_mu_name, conduct_district_name, patient_gender
FROM dated_conclusions
WHERE at_centre AND assessment_result_type_code = 1 AND accession_number <> ''
    AND doc_date BETWEEN '2026-06-16' AND '2026-07-01'
