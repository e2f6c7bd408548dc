-- uses: dated_conclusions
SELECT conduct_day, device_type,
    count(DISTINCT accession_number) FILTER (doc_date <= conduct_day + 20) AS cnt,
    count(DISTINCT accession_number) - cnt AS late_cnt
FROM dated_conclusions
WHERE accession_number <> '' AND conduct_day IS NOT NULL AND doc_date IS NOT NULL
GROUP BY conduct_day, device_type
