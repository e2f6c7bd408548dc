WITH visits AS (
    SELECT grain, (conduct_date + INTERVAL 3 HOUR)::DATE AS work_day,
        date_trunc(grain, work_day)::DATE AS period_start, ae_title,
        CASE
            WHEN ae_title IN ('SCAN_C1', 'SCAN_C2') THEN 'CT'
            WHEN ae_title IN ('SCAN_M1', 'SCAN_M2') THEN 'MRI'
            ELSE device_type
        END AS modality,
        conduct_mo_name, conduct_mu_name, accession_number, patient_id,
        count(DISTINCT accession_number) OVER (
            PARTITION BY work_day, ae_title, modality, conduct_mo_name, conduct_mu_name
        ) AS that_day
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM exams)
    WHERE accession_number <> '' AND ae_title IS NOT NULL AND conduct_date IS NOT NULL
)
SELECT grain, period_start, ae_title, modality, conduct_mo_name, conduct_mu_name,
    count(DISTINCT accession_number) AS studies, count(DISTINCT patient_id) AS patients,
    count(DISTINCT work_day) AS active_days, studies / active_days AS studies_per_day,
    max(that_day) AS peak_day_studies
FROM visits GROUP BY grain, period_start, ae_title, modality, conduct_mo_name, conduct_mu_name
