SELECT * EXCLUDE (paused),
    printf('%02d:%02d:%02d', paused // 3600, paused // 60 % 60, paused % 60) AS deferred_time
FROM (
    SELECT event_id, patient_id, medical_employee_job_info_id,
        string_agg(status, ' -> ' ORDER BY change_time, status) AS status_chain,
        count(*) FILTER (status = 'DEFERRED') AS cnt_deferred,
        min(change_time) FILTER (status = 'RUNNING') AS first_running,
        max(change_time) FILTER (status = 'RUNNING') AS last_running,
        date_sub('second', first_running, last_running) AS paused
    FROM status_changes
    WHERE change_time IS NOT NULL AND status IS NOT NULL
    GROUP BY event_id, patient_id, medical_employee_job_info_id
)
