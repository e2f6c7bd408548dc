-- uses: dated_conclusions, ai_verdicts
WITH in_force AS (
    SELECT diagnostic_code, doc_date, service_type, anatomical_areas, coefficient
    FROM (SELECT DISTINCT diagnostic_code, doc_date FROM dated_conclusions)
    JOIN tariffs USING (diagnostic_code)
    WHERE valid_from <= doc_date AND (doc_date < valid_to OR valid_to IS NULL)
    QUALIFY row_number() OVER (PARTITION BY diagnostic_code, doc_date ORDER BY valid_from DESC) = 1
)
SELECT c.*, norma_value, service_type, anatomical_areas,
    CASE
        WHEN diagnostic_code IN ('33', '34', '427') AND norma_value = '1' THEN 0.30
        ELSE coalesce(t.coefficient, 1.00)
    END::DECIMAL(10, 2) AS coefficient
FROM dated_conclusions c
LEFT JOIN ai_verdicts USING (study_uid)
LEFT JOIN in_force t USING (diagnostic_code, doc_date)
WHERE accession_number <> '' AND signed_at IS NOT NULL AND assessment_result_type_code <> 3
