SELECT ae_title, conduct_mo_name, conduct_mu_name,
    CASE
        WHEN ae_title IN ('SCAN_C1', 'SCAN_C2') THEN 'CT'
        WHEN ae_title IN ('SCAN_M1', 'SCAN_M2') THEN 'MRI'
        ELSE device_type
    END AS modality,
    (conduct_date + INTERVAL 3 HOUR)::DATE AS work_day, hour(conduct_date + INTERVAL 3 HOUR) AS hh
FROM exams
WHERE ae_title IS NOT NULL AND conduct_mo_name IS NOT NULL
    AND work_day BETWEEN '2026-01-01' AND '2026-06-30'
