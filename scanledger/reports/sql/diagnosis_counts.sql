-- uses: dated_conclusions, ai_verdicts, exam_facts
SELECT conduct_day, payment_source, device_type, assessment_result_type_code, conduct_mo_name,
    conduct_mu_name, centre.lpu_short_name AS centre_name, assignment_mu_id,
    referrer.lpu_short_name AS referrer_name, left(diag_code, 1) AS diag_code_letter, norma_value,
    coalesce(age, 'unspecified') AS age_group, count(DISTINCT accession_number) AS cnt
FROM dated_conclusions
LEFT JOIN ai_verdicts USING (study_uid)
LEFT JOIN exam_facts USING (accession_number)
LEFT JOIN facilities centre ON centre.lpu_id = assignment_describe_mu_id
LEFT JOIN facilities referrer ON referrer.lpu_id = assignment_mu_id
WHERE at_centre AND accession_number <> '' AND conduct_day BETWEEN '2026-04-01' AND '2026-06-30'
GROUP BY ALL
