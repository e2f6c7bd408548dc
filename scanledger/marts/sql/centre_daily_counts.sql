-- uses: dated_conclusions, ai_verdicts, exam_facts
WITH used AS (SELECT * FROM dated_conclusions WHERE at_centre AND accession_number <> '')
SELECT conduct_day, payment_source, device_type, assessment_result_type_code, conduct_mo_name,
    conduct_mu_name, norma_value, coalesce(age, 'unspecified') AS age_group,
    count(DISTINCT accession_number) AS cnt
FROM used
LEFT JOIN ai_verdicts USING (study_uid)
LEFT JOIN exam_facts USING (accession_number)
WHERE conduct_day IN (
    SELECT conduct_day FROM used WHERE doc_date BETWEEN '2026-06-11' AND '2026-07-01'
)
GROUP BY ALL
