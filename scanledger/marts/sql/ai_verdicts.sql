-- uses: ai_report_fields
SELECT study_uid, min(coalesce(norma, '')) AS norma_value, count(*) AS report_count
FROM ai_report_fields
WHERE app_source = 'CDS' AND ready_at IS NOT NULL AND study_uid IS NOT NULL AND NOT payload_missing
GROUP BY study_uid
