-- uses: judged_studies, ai_report_fields
WITH calls AS (
    SELECT study_uid, model_id, min(norma) AS norma
    FROM ai_report_fields
    WHERE app_source = 'CDS' AND ready_at IS NOT NULL AND model_id IS NOT NULL
        AND norma IN ('0', '1')
    GROUP BY ALL
), cases AS (
    SELECT *, unnest([date_trunc('month', doc_date)::DATE, NULL]) AS month_start
    FROM judged_studies JOIN calls USING (study_uid)
), counts AS (
    SELECT model_id, month_start, count(*) AS cases,
        count(*) FILTER (norma = '0' AND doctor_verdict = 'abnormal') AS both_abnormal,
        count(*) FILTER (norma = '0' AND doctor_verdict = 'normal') AS ai_only,
        count(*) FILTER (norma = '1' AND doctor_verdict = 'abnormal') AS doctor_only,
        count(*) FILTER (norma = '1' AND doctor_verdict = 'normal') AS both_normal,
        (both_abnormal + ai_only) * (both_abnormal + doctor_only)
            + (both_normal + ai_only) * (both_normal + doctor_only) AS by_chance
    FROM cases GROUP BY model_id, month_start
)
SELECT * EXCLUDE (by_chance),
    both_abnormal / nullif(both_abnormal + doctor_only, 0) AS sensitivity,
    both_normal / nullif(both_normal + ai_only, 0) AS specificity,
    (cases * (both_abnormal + both_normal) - by_chance) / nullif(cases * cases - by_chance, 0)
        AS kappa
FROM counts
