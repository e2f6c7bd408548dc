-- uses: dated_conclusions, exam_facts, active_benefits, ai_verdicts, study_task_state
WITH looked_up AS (
    SELECT *, (
        SELECT benefit FROM active_benefits b
        WHERE b.patient_id = exam_patient AND conduct_day BETWEEN benefit_start AND benefit_end
        ORDER BY benefit_start DESC, benefit
        LIMIT 1
    ) AS benefit
    FROM dated_conclusions JOIN exam_facts USING (accession_number)
    WHERE at_centre AND conduct_day BETWEEN '2026-06-12' AND '2026-07-01'
)
SELECT accession_number, conduct_date, signed_at, study_uid, patient_id, payment_source,
    device_type, diagnostic_name, assessment_result_type_code, conduct_mo_name, conduct_mu_name,
    diag_code, assignment_mu_id, lpu_short_name AS referrer_name,
    coalesce(age, 'unspecified') AS age_group, norma_value, coalesce(on_hold, false) AS on_hold,
    hold_end, hold_status, referrer_job, benefit
FROM looked_up
LEFT JOIN ai_verdicts USING (study_uid)
LEFT JOIN study_task_state USING (accession_number)
LEFT JOIN facilities ON lpu_id = assignment_mu_id
WHERE benefit IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY accession_number
    ORDER BY conduct_date, signed_at, study_uid, patient_id, payment_source, device_type,
        diagnostic_name, assessment_result_type_code, conduct_mo_name, conduct_mu_name, diag_code
) = 1
