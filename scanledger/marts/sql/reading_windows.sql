-- uses: dated_conclusions
SELECT study_uid, device_type AS modality, min(read_start) AS describe_start,
    min(signed_at) AS conclusion_time
FROM dated_conclusions
WHERE at_centre AND study_uid <> '' AND signed_at IS NOT NULL
    AND device_type IN ('CT', 'MRI', 'XR', 'MMG')
GROUP BY study_uid, device_type
QUALIFY row_number() OVER (
    PARTITION BY study_uid ORDER BY min(read_start) DESC NULLS LAST, device_type
) = 1
