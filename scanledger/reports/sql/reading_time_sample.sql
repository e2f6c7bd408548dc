-- uses: timed_conclusions
SELECT *, row_number() OVER (
    PARTITION BY diagnostic_code ORDER BY describe_start DESC, accession_number
)::INT AS recency_rank
FROM (
    SELECT diagnostic_code, accession_number, min(diagnostic_name) AS diagnostic_name,
        min(conduct_mo_name) AS conduct_mo_name, min(conduct_mu_name) AS conduct_mu_name,
        min(device_type) AS device_type, min(ae_title) AS ae_title, min(body_part) AS body_part,
        min(assignment_result_emp_fio) AS doctor_fio, min(read_start) AS describe_start,
        min(signed_at) AS describe_end,
        date_sub('second', describe_start, describe_end) AS duration_seconds
    FROM timed_conclusions WHERE by_doctor GROUP BY diagnostic_code, accession_number
)
WHERE describe_start <= describe_end AND duration_seconds <= 21600
QUALIFY recency_rank <= 15000
