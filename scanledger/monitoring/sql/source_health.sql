WITH recent_exams AS (
    SELECT * FROM exams WHERE conduct_date + INTERVAL 3 HOUR >= '2026-06-30'
), times AS (
    SELECT unnest(['exams', 'conclusions', 'trauma', 'queue', 'hold']) AS table_name,
        NULL::TIMESTAMP AS moment
    UNION ALL SELECT 'exams', conduct_date FROM recent_exams
    UNION ALL SELECT 'conclusions', e.conduct_date
    FROM conclusions JOIN recent_exams e USING (accession_number) WHERE accession_number <> ''
    UNION ALL SELECT feed, created_at FROM study_tasks
    WHERE CASE feed
        WHEN 'trauma' THEN created_at + INTERVAL 3 HOUR >= '2026-06-28'
        WHEN 'queue' THEN created_at + INTERVAL 3 HOUR >= '2026-06-30'
        WHEN 'hold' THEN created_at + INTERVAL 3 HOUR < '2026-07-02'
            AND (ended_at IS NULL OR ended_at + INTERVAL 3 HOUR >= '2026-06-30')
    END
), checks AS (
    SELECT table_name, table_name IN ('exams', 'conclusions') AS critical,
        count(moment) AS row_count, coalesce(max(moment), TIMESTAMP '1971-01-01') AS last_data,
        coalesce(list(moment ORDER BY moment DESC NULLS LAST)[2], TIMESTAMP '1971-01-01')
            AS previous_data,
        CASE
            WHEN row_count = 0 THEN 'no_data'
            WHEN last_data + INTERVAL 3 HOUR >= '2026-07-01' THEN 'today'
            WHEN last_data + INTERVAL 3 HOUR >= '2026-06-30' THEN 'yesterday'
            ELSE 'older'
        END AS table_status,
        date_sub('second', last_data, TIMESTAMP '2026-07-01 09:00:00') AS latency_seconds
    FROM times GROUP BY table_name
)
SELECT *,
    if(bool_or(critical AND table_status <> 'today') OVER (), 'unfit', 'fit') AS overall_status
FROM checks
