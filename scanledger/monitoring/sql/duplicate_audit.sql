WITH copies AS (
    SELECT unnest(['exams', 'conclusions', 'viewer_log', 'status_changes']) AS table_name, 0 AS n
    UNION ALL SELECT 'exams', count(*) FROM exams GROUP BY nullif(accession_number, '')
    UNION ALL SELECT 'conclusions', count(*) FROM conclusions
    GROUP BY nullif(accession_number, ''), nullif(diagnostic_code, '')
    UNION ALL SELECT 'viewer_log', count(*) FROM viewer_log
    GROUP BY nullif(study_iuid, ''), nullif(series_iuid, ''), opened_at, nullif(procedure_name, '')
    UNION ALL SELECT 'status_changes', count(*) FROM status_changes
    GROUP BY nullif(event_id, ''), change_time, nullif(status, '')
)
SELECT table_name, sum(n)::BIGINT AS total_rows, count(*) FILTER (n > 0) AS distinct_keys,
    total_rows - distinct_keys AS surplus_rows, count(*) FILTER (n > 1) AS repeated_keys
FROM copies
GROUP BY table_name
