-- uses: dated_conclusions
SELECT *, studies / sum(studies) OVER (PARTITION BY doc_date, device_type) AS share
FROM (
    SELECT doc_date, device_type, assignment_describe_mu_id,
        count(DISTINCT accession_number) AS studies, lpu_short_name AS reader_name,
        coalesce(at_centre, false) AS at_centre
    FROM dated_conclusions LEFT JOIN facilities ON lpu_id = assignment_describe_mu_id
    WHERE accession_number <> '' AND assessment_result_type_code <> 3
        AND doc_date BETWEEN '2026-06-11' AND '2026-07-01'
    GROUP BY ALL
)
