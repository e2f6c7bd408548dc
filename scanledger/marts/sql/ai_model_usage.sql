-- uses: dated_conclusions, series_tags
WITH studies AS (
    SELECT DISTINCT study_uid, device_type AS modality FROM dated_conclusions
    WHERE at_centre AND study_uid <> '' AND doc_date BETWEEN '2026-06-18' AND '2026-07-10'
)
SELECT s.modality, (opened_at + INTERVAL 3 HOUR)::DATE AS event_date,
    try_cast(split_part(series_iuid, '.', -2) AS INT) AS model_id, procedure_name, access_method,
    count(*) AS event_count
FROM studies s
JOIN series_tags USING (modality)
JOIN viewer_log v ON v.study_iuid = study_uid AND v.modality = series_tag
WHERE opened_at::DATE BETWEEN '2026-06-28' AND '2026-06-30' AND model_id BETWEEN 1 AND 9999
    AND regexp_full_match(split_part(series_iuid, '.', -2), '[0-9]+')
GROUP BY ALL
