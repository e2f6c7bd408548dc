-- uses: timed_conclusions
WITH readings AS (
    SELECT accession_number, diagnostic_code, min(read_start) AS describe_start,
        min(signed_at) AS describe_end, min(patient_id) AS patient_id,
        min(assignment_result_emp_job_execution_id) AS job
    FROM timed_conclusions
    WHERE read_day >= '2025-06-01'
    GROUP BY accession_number, diagnostic_code
    HAVING describe_start <= describe_end
), sessions AS (
    SELECT event_id, patient_id, medical_employee_job_info_id AS job,
        string_agg(status, ' -> ' ORDER BY change_time, status) AS status_chain,
        count(*) FILTER (status = 'DEFERRED') AS deferrals,
        min(change_time) FILTER (status = 'RUNNING') AS first_running,
        max(change_time) FILTER (status = 'RUNNING') AS last_running
    FROM status_changes
    WHERE status IS NOT NULL AND change_time + INTERVAL 3 HOUR >= '2025-06-01'
    GROUP BY ALL
)
SELECT accession_number, diagnostic_code, describe_start, describe_end, event_id,
    coalesce(deferrals, 0) AS cnt_deferred, status_chain,
    coalesce(last_running <= describe_end, false) AS used_last_running,
    date_sub('second', describe_start, describe_end) AS raw_seconds,
    date_sub('second', if(used_last_running, last_running, describe_start), describe_end)
        AS corrected_seconds
FROM readings LEFT JOIN sessions USING (patient_id, job)
QUALIFY row_number() OVER (
    PARTITION BY accession_number, diagnostic_code
    ORDER BY abs(epoch_us(first_running) - epoch_us(describe_end)), event_id
) = 1
