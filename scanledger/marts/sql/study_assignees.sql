-- uses: doctor_name_spans
SELECT e.accession_number, t.created_at AS assigned_at, t.job_execution_id, n.fio AS task_list_fio
FROM study_tasks t
JOIN exams e USING (assignment_id)
LEFT JOIN doctor_name_spans n ON n.doctor_id = t.job_execution_id
WHERE t.feed = 'task' AND e.accession_number <> ''
QUALIFY row_number() OVER (
    PARTITION BY e.accession_number
    ORDER BY t.created_at DESC NULLS LAST, t.job_execution_id, n.job_to DESC, n.fio
) = 1
