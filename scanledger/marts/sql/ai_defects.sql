-- uses: ai_report_fields
WITH models AS (
    SELECT study_uid, bool_or(payload_missing OR error_text IS NOT NULL) AS failed,
        date_sub('second', min(ready_at), greatest(max(sent_at), max(latest_image_at))) AS delay,
        if(model_id IN (1099, 1150, 1181, 1182, 1185, 1186, 1187, 1190, 1253), 180, 390) AS allowed
    FROM ai_report_fields
    WHERE app_source = 'CDS' AND study_uid IS NOT NULL AND ready_at >= '2025-09-01'
    GROUP BY study_uid, model_id
)
SELECT study_uid, bool_or(failed) AS has_failure,
    coalesce(bool_or(delay >= allowed), false) AS has_late, max(delay) AS max_delay_seconds
FROM models
GROUP BY study_uid
HAVING has_failure OR has_late
