-- uses: inpatient_studies, landed_lines
WITH signers AS (
    SELECT line ->> 'naz_id' AS naz_id, min(line ->> 'sign_emp_id') AS sign_emp_id
    FROM landed_lines WHERE feed = 'inpatient_orders' GROUP BY ALL
)
SELECT date_time::DATE AS date_dt, sign_emp_id, organisation, unit_name,
    line ->> 'device_type' AS device_type, count(DISTINCT line ->> 'studyuid') AS studies
FROM inpatient_studies LEFT JOIN signers ON naz_id = (line ->> 'naz_id')
WHERE date_time >= '2026-06-01'
GROUP BY ALL
