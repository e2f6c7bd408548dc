-- uses: load_events
WITH times AS (
    SELECT unnest(['exams', 'conclusions', 'trauma']) AS entity, NULL::TIMESTAMP AS moment
    UNION ALL SELECT 'exams', conduct_date FROM exams WHERE ae_title IS NOT NULL
    UNION ALL SELECT 'conclusions', assignment_result_doc_created_date FROM conclusions
    WHERE accession_number <> ''
    UNION ALL SELECT 'trauma', created_at FROM study_tasks
    WHERE feed = 'trauma' AND accession_number IS NOT NULL
), loads AS (
    SELECT entity, max(loaded) AS etl_last_loaded FROM load_events
    WHERE event_type = 'completed' GROUP BY entity
)
SELECT entity, TIMESTAMP '2026-07-01 09:00:00' AS run_ts, etl_last_loaded,
    max(moment) AS max_source_date,
    count(*) FILTER ((moment + INTERVAL 3 HOUR)::DATE = '2026-06-30') AS cnt_yesterday,
    count(*) FILTER ((moment + INTERVAL 3 HOUR)::DATE = '2026-06-29') AS cnt_day_before
FROM times LEFT JOIN loads USING (entity)
GROUP BY entity, etl_last_loaded
