-- uses: study_task_state, study_assignees, exam_benefits
WITH trauma_pairs AS (
    SELECT t.ae_title, e.research_id
    FROM study_tasks t JOIN exams e USING (accession_number)
    WHERE t.feed = 'trauma' AND accession_number <> '' AND e.research_id NOT IN (33, 34, 427)
        AND t.created_at + INTERVAL 3 HOUR >= '2026-06-17'
), unfinished AS (
    SELECT accession_number, conduct_date, assignment_conduct_id, assignment_status,
        conduct_mo_name, conduct_mu_name, research_id, research_name, device_type, ae_title,
        patient_id
    FROM exams ANTI JOIN trauma_pairs USING (ae_title, research_id)
    WHERE accession_number <> '' AND ae_title IS NOT NULL AND assignment_status <> 'done'
        AND conduct_date + INTERVAL 3 HOUR >= '2026-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY accession_number
        ORDER BY conduct_date, assignment_conduct_id, assignment_status, conduct_mo_name,
            conduct_mu_name, research_id, research_name, device_type, ae_title, patient_id
    ) = 1
), authors AS (
    SELECT accession_number, assignment_result_emp_fio AS last_author FROM conclusions
    QUALIFY row_number() OVER (
        PARTITION BY accession_number
        ORDER BY assignment_result_doc_created_date DESC NULLS LAST, assignment_result_emp_fio
    ) = 1
)
SELECT u.*, last_author, coalesce(on_hold, false) AS on_hold, hold_end, hold_status, queue_status,
    queue_reading_type, queue_action, queue_cito, task_list_fio, benefit,
    max(conduct_date) OVER () AS meta_load_date, TIMESTAMP '2026-07-01 09:00:00' AS load_datetime
FROM unfinished u
LEFT JOIN study_task_state USING (accession_number)
LEFT JOIN study_assignees USING (accession_number)
LEFT JOIN authors USING (accession_number)
JOIN exam_benefits b ON b.accession_number = u.accession_number
    AND b.patient_id IS NOT DISTINCT FROM u.patient_id
    AND b.conduct_day = (conduct_date + INTERVAL 3 HOUR)::DATE
WHERE is_trauma IS NOT TRUE AND queue_action IS DISTINCT FROM 'DEL_ASSIGNMENT'
