-- uses: timed_conclusions
SELECT diagnostic_code, phase, min(name) AS diagnostic_name, count(*) AS n_studies,
    avg(duration) AS avg_seconds, median(duration // 60) AS median_minutes,
    min(duration // 60) AS min_minutes, max(duration // 60) AS max_minutes
FROM (
    SELECT diagnostic_code, if(min(read_day) < '2026-02-17', 'before', 'after') AS phase,
        min(diagnostic_name) AS name,
        date_sub('second', min(read_start), min(signed_at)) AS duration
    FROM timed_conclusions
    WHERE diagnostic_code IN ('33', '427') AND read_day BETWEEN '2026-01-18' AND '2026-03-18'
    GROUP BY diagnostic_code, accession_number
    HAVING min(read_start) <= min(signed_at)
)
GROUP BY diagnostic_code, phase
