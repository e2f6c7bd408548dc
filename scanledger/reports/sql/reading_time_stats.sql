-- uses: timed_conclusions
SELECT diagnostic_code, min(name) AS diagnostic_name, count(*) AS n_studies,
    avg(duration) AS avg_seconds, median(duration // 60) AS median_minutes,
    min(duration // 60) AS min_minutes, max(duration // 60) AS max_minutes
FROM (
    SELECT diagnostic_code, min(diagnostic_name) AS name,
        date_sub('second', min(read_start), min(signed_at)) AS duration
    FROM timed_conclusions
    WHERE read_day >= '2026-04-02'
    GROUP BY diagnostic_code, accession_number
    HAVING min(read_start) <= min(signed_at)
)
GROUP BY diagnostic_code
