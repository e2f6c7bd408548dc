WITH spans AS (
    SELECT medical_employee_id, fio, min(sdate) AS first_day, max(edate) AS last_day
    FROM staff
    WHERE record_type = 'employee' AND edate >= '2023-01-01'
    GROUP BY medical_employee_id, fio, cur
), jobs AS (
    SELECT medical_employee_id, doctor_id, sdate,
        if(edate = '2299-12-31', DATE '2099-12-31', edate) AS ended
    FROM staff
    WHERE record_type = 'job' AND edate >= '2023-01-01' AND doctor_id IS NOT NULL
)
SELECT doctor_id, fio, min(sdate) AS job_from, max(ended) AS job_to
FROM jobs JOIN spans USING (medical_employee_id)
WHERE ended BETWEEN first_day AND last_day
GROUP BY doctor_id, fio
