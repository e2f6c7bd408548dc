WITH documents AS (
    SELECT app_source, coalesce(raw_data = 'null', false) AS payload_missing,
        CASE WHEN json_valid(raw_data) THEN raw_data END AS payload,
        CASE WHEN json_valid(computed_data) THEN computed_data END AS tracking
    FROM ai_reports
), split AS (
    SELECT *, [
        regexp_extract(
            tracking ->> field,
            '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d):([0-5]\d|60)(?:\.\d+)?'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
            ['day', 'minute', 'second', 'sign', 'hours', 'minutes']
        )
        FOR field IN
            ['pumStudyReadyForAiTime', 'pumReportSentTime', 'pumReportLatestDicomInstanceTime']
    ] AS parts
    FROM documents
), timed AS (
    SELECT *, [
        try_strptime(p.day || ' ' || p.minute || ':' || least(p.second, '59'), '%Y-%m-%d %H:%M:%S')
            - to_minutes(coalesce(
                try_cast(p.sign || p.hours AS INT) * 60 + try_cast(p.sign || p.minutes AS INT), 0
            ))
        FOR p IN parts
    ] AS times,
    if(payload_missing, tracking ->> 'modelId', payload ->> '$.aiResult.modelId') AS model
    FROM split
)
SELECT app_source, payload_missing,
    nullif(if(payload_missing, tracking ->> 'studyUid', payload ->> 'studyIUID'), '') AS study_uid,
    CASE WHEN regexp_full_match(model, '-?\d+') THEN try_cast(model AS INT) END AS model_id,
    nullif(payload ->> '$.aiResult.norma', '') AS norma,
    nullif(payload ->> '$.aiResult.error', '') AS error_text,
    times[1] AS ready_at, times[2] AS sent_at, times[3] AS latest_image_at
FROM timed
