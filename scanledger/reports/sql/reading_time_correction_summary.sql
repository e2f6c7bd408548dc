-- uses: reading_time_corrected
SELECT diagnostic_code, count(*) AS n_studies, avg(used_last_running::INT) AS corrected_share,
    avg(raw_seconds) AS raw_mean, median(raw_seconds) AS raw_median, max(raw_seconds) AS raw_max,
    avg(corrected_seconds) AS corrected_mean, median(corrected_seconds) AS corrected_median,
    max(corrected_seconds) AS corrected_max
FROM reading_time_corrected
GROUP BY diagnostic_code
