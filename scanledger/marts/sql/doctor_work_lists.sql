-- uses: study_assignees, study_task_state
WITH studies AS (
    SELECT *,
        (SELECT min(device_type) FROM exams WHERE accession_number = listed.accession_number)
            AS device_type,
        CASE
            WHEN listed.accession_number IN (
                SELECT accession_number FROM conclusions
                WHERE assignment_result_doc_created_date IS NOT NULL
            ) THEN 'signed'
            WHEN queue_action = 'DEL_ASSIGNMENT' THEN 'withdrawn'
            WHEN on_hold THEN 'held'
            ELSE 'waiting'
        END AS state
    FROM study_assignees listed LEFT JOIN study_task_state USING (accession_number)
    WHERE (assigned_at + INTERVAL 3 HOUR)::DATE BETWEEN DATE '2026-06-26' AND DATE '2026-07-01'
)
SELECT job_execution_id, device_type, task_list_fio, count(*) AS studies,
    count(*) FILTER (state = 'signed') AS signed,
    count(*) FILTER (state = 'withdrawn') AS withdrawn,
    count(*) FILTER (state = 'held') AS held,
    count(*) FILTER (state = 'waiting') AS waiting,
    count(*) FILTER (state = 'waiting' AND queue_cito = '1') AS urgent_waiting,
    min(assigned_at) FILTER (state = 'waiting') AS oldest_waiting_at
FROM studies
GROUP BY ALL
