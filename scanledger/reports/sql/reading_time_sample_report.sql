-- uses: reading_time_sample
WITH summary AS (
    SELECT diagnostic_code, diagnostic_name, count(*) AS n_studies,
        [
            round_even(avg(duration_seconds), 0), median(duration_seconds // 60) * 60,
            min(duration_seconds // 60) * 60, max(duration_seconds // 60) * 60
        ]::BIGINT[] AS figures
    FROM reading_time_sample GROUP BY diagnostic_code, diagnostic_name
), written AS (
    SELECT *, [printf('%d:%02d:%02d', s // 3600, s // 60 % 60, s % 60) FOR s IN figures] AS texts
    FROM summary
)
SELECT diagnostic_code, diagnostic_name,
    row_number() OVER (
        ORDER BY try_cast(regexp_extract(diagnostic_code, '^[0-9]{1,18}$') AS BIGINT),
            diagnostic_code, diagnostic_name
    )::INT AS sort_position,
    n_studies, texts[1] AS avg_time, texts[2] AS median_time, texts[3] AS min_time,
    texts[4] AS max_time
FROM written
