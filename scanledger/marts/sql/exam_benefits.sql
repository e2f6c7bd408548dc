-- uses: active_benefits
SELECT accession_number, e.patient_id, conduct_day, benefit, benefit_start
FROM (SELECT *, (conduct_date + INTERVAL 3 HOUR)::DATE AS conduct_day FROM exams) e
LEFT JOIN active_benefits b
    ON b.patient_id = e.patient_id AND conduct_day BETWEEN benefit_start AND benefit_end
WHERE accession_number <> ''
QUALIFY row_number() OVER (
    PARTITION BY accession_number, e.patient_id, conduct_day ORDER BY benefit_start DESC, benefit
) = 1
