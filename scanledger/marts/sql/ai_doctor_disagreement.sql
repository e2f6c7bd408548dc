-- uses: judged_studies, ai_verdicts
SELECT accession_number, study_uid, doc_date, device_type, diagnostic_code,
    assignment_result_emp_id, assignment_result_emp_fio, entry_id,
    if(norma_value = '1', 'doctor_only', 'ai_only') AS finding_seen_by,
    'entered_verdict' AS verdict_source
FROM judged_studies JOIN ai_verdicts USING (study_uid)
WHERE norma_value = if(doctor_verdict = 'normal', '0', '1')
