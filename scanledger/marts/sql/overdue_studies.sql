-- uses: dated_conclusions, study_task_state
WITH sessions AS (
    SELECT event_id, patient_id,
        medical_employee_job_info_id AS assignment_result_emp_job_execution_id,
        string_agg(status, ' -> ' ORDER BY change_time, status) AS status_chain,
        count(*) FILTER (status = 'DEFERRED') AS deferrals,
        min(change_time) FILTER (status = 'RUNNING') AS first_running,
        max(change_time) FILTER (status = 'RUNNING') AS last_running,
        date_sub('second', first_running, last_running) AS paused
    FROM status_changes
    WHERE status IS NOT NULL
        AND (change_time + INTERVAL 3 HOUR)::DATE BETWEEN '2026-05-29' AND '2026-07-01'
    GROUP BY event_id, patient_id, medical_employee_job_info_id
), pairs AS (
    SELECT accession_number, signed_at, conduct_date, patient_id, assignment_result_emp_fio,
        device_type, diagnostic_code, conduct_mo_name,
        coalesce(hold_end, conduct_date) AS effective_start, hold_end IS NOT NULL AS has_pin,
        date_sub('hour', effective_start, signed_at) AS hours_overdue,
        if(hours_overdue < 48, 'under_48h', '48h_plus') AS time_interval,
        event_id, first_running, last_running,
        printf('%02d:%02d:%02d', paused // 3600, paused // 60 % 60, paused % 60) AS deferred_time,
        status_chain, coalesce(deferrals, 0) AS cnt_deferred
    FROM dated_conclusions
    LEFT JOIN study_task_state USING (accession_number)
    LEFT JOIN sessions USING (patient_id, assignment_result_emp_job_execution_id)
    WHERE at_centre AND accession_number <> '' AND doc_date BETWEEN '2026-06-12' AND '2026-07-01'
)
SELECT * FROM pairs
WHERE hours_overdue >= 24
QUALIFY row_number() OVER (
    PARTITION BY accession_number
    ORDER BY event_id IS NULL, abs(epoch_us(first_running) - epoch_us(signed_at)), signed_at,
        conduct_date, patient_id, assignment_result_emp_fio, device_type, diagnostic_code,
        conduct_mo_name, event_id, first_running, last_running, status_chain
) = 1
