-- uses: recent_readings
SELECT * EXCLUDE (s), printf('%d:%02d:%02d', s // 3600, s // 60 % 60, s % 60) AS avg_time
FROM (
    SELECT report_date, diagnostic_code, diagnostic_name, modality, count(*) AS n_studies,
        avg(duration) AS avg_seconds, round_even(avg(duration), 0)::BIGINT AS s
    FROM recent_readings
    GROUP BY ALL
)
