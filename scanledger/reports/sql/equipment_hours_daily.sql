-- uses: outpatient_exams
SELECT ae_title, work_day, min(modality) AS modality, min(conduct_mo_name) AS conduct_mo_name,
    min(conduct_mu_name) AS conduct_mu_name, count(DISTINCT hh)::INT AS hour_slots,
    (max(hh) - min(hh) + 1)::INT AS hour_span
FROM outpatient_exams
GROUP BY ae_title, work_day
