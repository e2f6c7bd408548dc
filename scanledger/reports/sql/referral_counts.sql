-- uses: dated_conclusions, exam_facts
SELECT conduct_day, device_type, conduct_mo_name, conduct_mu_name, diag_code, payment_source,
    assessment_result_type_code, assignment_mu_id, referrer.lpu_short_name AS referrer_name,
    child.lpu_short_name AS child_name, count(c.accession_number) AS cnt
FROM dated_conclusions c
LEFT JOIN exam_facts USING (accession_number)
LEFT JOIN facilities referrer ON referrer.lpu_id = assignment_mu_id
LEFT JOIN facilities child ON child.main_lpu_id = assignment_mu_id
WHERE at_centre AND conduct_day BETWEEN '2026-04-01' AND '2026-06-30'
GROUP BY ALL
