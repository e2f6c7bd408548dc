-- uses: priced_conclusions, ai_defects, exam_facts, study_task_state
WITH studies AS (
    SELECT * FROM priced_conclusions
    WHERE doc_date BETWEEN '2026-06-01' AND '2026-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY accession_number
        ORDER BY signed_at, diagnostic_code, assignment_result_emp_id, assignment_result_emp_fio,
            payment_source, device_type, diagnostic_name, assessment_result_type_code,
            conduct_mo_name, conduct_mu_name, conduct_district_name, patient_gender,
            assignment_describe_mu_id, study_uid, conduct_date
    ) = 1
)
SELECT doc_date, assignment_result_emp_id, assignment_result_emp_fio, payment_source, device_type,
    diagnostic_name, assessment_result_type_code, conduct_mo_name, conduct_mu_name,
    conduct_district_name, patient_gender, assignment_describe_mu_id, service_type,
    anatomical_areas, norma_value, has_failure IS NOT NULL AS has_defect_ab,
    coalesce(age, 'unspecified') AS age_group, hold_end IS NOT NULL AS has_task_pin_record,
    coalesce(is_trauma, false) AS has_trauma,
    CASE
        WHEN signed_at < coalesce(hold_end, conduct_date) + INTERVAL 24 HOUR THEN 'under_24h'
        WHEN signed_at < coalesce(hold_end, conduct_date) + INTERVAL 48 HOUR THEN 'under_48h'
        ELSE '48h_plus'
    END AS time_interval,
    count(*) AS cnt, sum(coefficient)::DECIMAL(18, 2) AS total_coefficient
FROM studies
LEFT JOIN ai_defects USING (study_uid)
LEFT JOIN exam_facts USING (accession_number)
LEFT JOIN study_task_state USING (accession_number)
GROUP BY ALL
