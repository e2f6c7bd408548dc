SELECT (conduct_date + INTERVAL 3 HOUR)::DATE AS conduct_day, assignment_mu_name, conduct_mo_name,
    conduct_mu_name, research_subtype_name, device_type, ae_title, research_id, research_name,
    coalesce(payment_source, 'insurance') AS payment_source,
    if(patient_age >= 18, 'adult', 'child') AS age_group, c.uid IS NOT NULL AS described,
    count(DISTINCT accession_number) AS cnt
FROM exams
LEFT JOIN (SELECT DISTINCT nullif(study_uid, '') AS uid FROM conclusions) c ON c.uid = study_uid
WHERE ae_title IS NOT NULL AND conduct_day >= '2024-01-01' AND (
    contains(assignment_mu_name, 'ONCO')
    OR assignment_mu_name IN ('Zurmal Blood Centre', 'Fenlup Tumour Centre')
)
GROUP BY ALL
