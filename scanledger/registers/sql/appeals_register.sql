-- uses: newest_crm_items
WITH dated AS (
    SELECT *, [
        CASE WHEN try_cast(written AS TIMESTAMP) IS NOT NULL THEN
            try_cast(regexp_extract(written, '^\d{4}-\d\d-\d\d') AS DATE)
        END
        FOR written IN [texts['ufReceived'], texts['createdTime']]
    ] AS dates
    FROM newest_crm_items WHERE feed = 'appeals' AND id IS NOT NULL
), appeals AS (
    SELECT id AS appeal_id, texts['stageId'] AS stage, texts['ufDirection'] AS direction,
        texts['ufKind'] AS kind, texts['title'] AS title, texts['sourceId'] AS channel,
        texts['createdBy'] AS created_by, texts['assignedById'] AS assigned_to,
        texts['ufReason'] AS reasons, texts['ufDoctors'] AS doctors, texts['ufText'] AS appeal_text,
        texts['ufUrgent'] AS urgent, texts['ufNote'] AS note,
        strftime(dates[1], '%d.%m.%Y') AS received_on,
        coalesce(strftime(dates[2], '%d.%m.%Y'), texts['createdTime']) AS created_on,
        date_trunc('week', dates[2])::DATE AS first_day_of_week
    FROM dated WHERE dates[1] >= '2026-01-01'
)
SELECT appeal_id,
    coalesce(COLUMNS(* EXCLUDE (appeal_id, first_day_of_week)), 'Not filled') AS "\0",
    first_day_of_week
FROM appeals
WHERE stage IN ('Methods', 'Reference', 'Answered')
    AND direction IN ('Methods', 'Reading', 'Reference') AND contains(kind, 'Repeat') IS NOT TRUE
