-- uses: dated_conclusions
WITH studies AS (
    SELECT accession_number, (min(conduct_date) + INTERVAL 3 HOUR)::DATE AS opened,
        min(device_type) AS device_type
    FROM exams WHERE accession_number <> '' GROUP BY accession_number
), closings AS (
    SELECT accession_number, min(doc_date) AS closed FROM dated_conclusions GROUP BY ALL
), days AS (
    SELECT DATE '2026-01-01' + n::INT AS report_day FROM range(181) AS numbers (n)
)
SELECT report_day, device_type, count(*) AS open_studies,
    count(*) FILTER (opened = report_day) AS new_open, max(report_day - opened)::INT AS oldest_days
FROM studies
LEFT JOIN closings USING (accession_number)
JOIN days ON report_day >= opened AND report_day < coalesce(closed, DATE '9999-01-01')
WHERE opened >= '2026-01-01'
GROUP BY report_day, device_type
