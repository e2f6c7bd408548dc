SELECT accession_number, min(patient_id) AS exam_patient, min(assignment_mu_id) AS assignment_mu_id,
    CASE WHEN min(patient_age) >= 18 THEN 'adult' WHEN min(patient_age) < 18 THEN 'child' END AS age
FROM exams
WHERE accession_number <> ''
GROUP BY accession_number
