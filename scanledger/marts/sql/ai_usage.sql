-- uses: dated_conclusions, series_tags, ai_report_fields
WITH studies AS (
    SELECT study_uid, device_type AS modality,
        first(accession_number ORDER BY read_start, accession_number)
            FILTER (accession_number IS NOT NULL) AS accession_number,
        first(assignment_result_emp_fio ORDER BY read_start, assignment_result_emp_fio)
            FILTER (assignment_result_emp_fio IS NOT NULL) AS doctor_fio,
        min(read_start) AS describe_start, min(signed_at) AS conclusion_time
    FROM dated_conclusions
    WHERE at_centre AND study_uid <> '' AND doc_date BETWEEN '2026-06-28' AND '2026-06-30'
        AND device_type IN ('CT', 'MRI', 'XR', 'MMG')
    GROUP BY study_uid, device_type
    QUALIFY row_number() OVER (
        PARTITION BY study_uid ORDER BY min(read_start) DESC NULLS LAST, device_type
    ) = 1
), opens AS (
    SELECT study_uid, opened_at, access_method,
        (opened_at BETWEEN describe_start - INTERVAL 5 MINUTE AND conclusion_time) IS TRUE
            AS inside,
        access_method IN ('MANUAL_LOAD', 'SCROLL') AS active,
        access_method IN ('AUTO_LOAD', 'AUTO_GRID') AS passive,
        procedure_name IN ('AI_VIEW_START', 'AI_VIEW_END') AS viewed,
        procedure_name = 'AI_VIEW_ENLARGE' AS enlarged,
        CASE WHEN active OR viewed OR enlarged THEN 'active' WHEN passive THEN 'passive' END AS kind
    FROM studies
    JOIN series_tags USING (modality)
    JOIN viewer_log v ON v.study_iuid = study_uid AND v.modality = series_tag
    WHERE opened_at::DATE BETWEEN '2026-06-21' AND '2026-07-30'
), answers AS (
    SELECT study_uid, min(norma) AS norma_value
    FROM ai_report_fields WHERE app_source = 'CDS' AND ready_at IS NOT NULL GROUP BY study_uid
)
SELECT s.*, norma_value IS NOT NULL AS has_ai, norma_value,
    coalesce(min(kind) FILTER (inside), 'no_ai') AS ai_interaction,
    min(opened_at) FILTER (inside) AS first_ai_open,
    date_diff('minute', describe_start, first_ai_open) AS mins_to_first_ai,
    coalesce(first_ai_open < conclusion_time, false) AS ai_before_conclusion,
    count(*) FILTER (inside AND active) AS active_in_window,
    count(*) FILTER (inside AND viewed) AS view_in_window,
    count(*) FILTER (inside AND enlarged) AS enlarge_in_window,
    count(*) FILTER (inside AND passive) AS passive_in_window,
    coalesce(min(kind) FILTER (NOT inside), 'none') AS outside_ai_interaction,
    count(*) FILTER (NOT inside AND active) AS outside_active_cnt,
    count(*) FILTER (NOT inside AND (viewed OR enlarged)) AS outside_view_cnt,
    count(*) FILTER (NOT inside AND passive) AS outside_passive_cnt,
    string_agg(DISTINCT access_method, ', ' ORDER BY access_method) AS methods_used
FROM studies s
LEFT JOIN answers USING (study_uid)
LEFT JOIN opens USING (study_uid)
GROUP BY s.study_uid, modality, accession_number, doctor_fio, describe_start, conclusion_time,
    norma_value
