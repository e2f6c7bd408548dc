-- uses: priced_conclusions
SELECT accession_number, doc_date, diagnostic_code, assignment_result_emp_id, norma_value,
    service_type, anatomical_areas, coefficient
FROM priced_conclusions
QUALIFY row_number() OVER (
    PARTITION BY accession_number
    ORDER BY signed_at, diagnostic_code, assignment_result_emp_id, study_uid
) = 1
