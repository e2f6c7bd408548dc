-- uses: timed_conclusions
SELECT min(doc_date) AS report_date, diagnostic_code, min(diagnostic_name) AS diagnostic_name,
    min(device_type) AS modality, date_sub('second', min(read_start), min(signed_at)) AS duration
FROM timed_conclusions
WHERE by_doctor AND signed_at >= '2026-06-01 09:00:00'
GROUP BY diagnostic_code, accession_number
HAVING min(read_start) <= min(signed_at) AND duration <= 21600
