-- uses: reading_windows, viewer_events_tagged
WITH used AS (
    SELECT study_uid, min(CASE
        WHEN access_method IN ('MANUAL_LOAD', 'SCROLL') THEN 'active'
        WHEN procedure_name IN ('AI_VIEW_START', 'AI_VIEW_END', 'AI_VIEW_ENLARGE') THEN 'active'
        WHEN access_method IN ('AUTO_LOAD', 'AUTO_GRID') THEN 'passive'
    END) AS strongest
    FROM viewer_events_tagged WHERE in_window GROUP BY study_uid
), readings AS (
    SELECT date_trunc('month', conclusion_time + INTERVAL 3 HOUR)::DATE AS month_start, modality,
        coalesce(strongest, 'no_ai') AS ai_interaction,
        date_sub('second', describe_start, conclusion_time) AS duration
    FROM reading_windows LEFT JOIN used USING (study_uid)
    WHERE describe_start <= conclusion_time AND duration <= 21600
)
SELECT month_start, modality, ai_interaction, count(*) AS n_studies,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start, modality) AS study_share,
    avg(duration) AS avg_seconds, median(duration) AS median_seconds
FROM readings
GROUP BY month_start, modality, ai_interaction
