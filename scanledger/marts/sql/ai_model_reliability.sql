-- uses: ai_report_fields
WITH results AS (
    SELECT model_id, date_trunc('month', min(ready_at) + INTERVAL 3 HOUR)::DATE AS month_start,
        bool_or(payload_missing OR error_text IS NOT NULL) AS failed,
        date_sub('second', min(ready_at), greatest(max(sent_at), max(latest_image_at))) AS delay,
        if(model_id IN (1099, 1150, 1181, 1182, 1185, 1186, 1187, 1190, 1253), 180, 390) AS allowed
    FROM ai_report_fields
    WHERE app_source = 'CDS' AND study_uid IS NOT NULL AND ready_at IS NOT NULL
    GROUP BY study_uid, model_id
)
SELECT model_id, month_start, count(*) AS studies, count(*) FILTER (failed) AS failed_studies,
    count(*) FILTER (delay >= allowed) AS late_studies,
    count(*) FILTER (failed OR delay >= allowed) / count(*) AS defect_share,
    avg(delay) AS avg_delay_seconds
FROM results
GROUP BY model_id, month_start
