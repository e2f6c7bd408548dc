-- uses: ai_report_fields
WITH studies AS (
    SELECT study_uid AS uid, (conduct_date + INTERVAL 3 HOUR)::DATE AS conduct_day, device_type,
        conduct_mo_name
    FROM exams WHERE study_uid <> '' AND conduct_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY study_uid ORDER BY conduct_date, device_type, conduct_mo_name
    ) = 1
), reports AS (
    SELECT * FROM ai_report_fields WHERE app_source = 'CDS'
), answers AS (
    SELECT * FROM reports WHERE norma IN ('0', '1') AND error_text IS NULL
), steps AS (
    SELECT *, EXISTS (FROM reports WHERE study_uid = uid) AS reached,
        EXISTS (FROM answers WHERE study_uid = uid) AS has_answer,
        (SELECT min(sent_at) FROM answers WHERE study_uid = uid) AS sent,
        (SELECT min(assignment_describe_start_date) FROM conclusions WHERE study_uid = uid) AS opened
    FROM studies
)
SELECT conduct_day, device_type, conduct_mo_name, count(*) AS studies,
    count(*) FILTER (reached) AS reached_ai, count(*) FILTER (has_answer) AS answered,
    count(opened) FILTER (has_answer) AS answered_and_read,
    count(*) FILTER (sent <= opened) AS answered_in_time
FROM steps GROUP BY ALL
