-- uses: reading_windows, series_tags
SELECT study_uid, w.modality, opened_at, procedure_name, access_method,
    (opened_at BETWEEN describe_start - INTERVAL 5 MINUTE AND conclusion_time) IS TRUE AS in_window
FROM reading_windows w
JOIN series_tags USING (modality)
JOIN viewer_log v ON v.study_iuid = study_uid AND v.modality = series_tag
WHERE opened_at IS NOT NULL
