-- uses: landed_lines
SELECT line, main_lpu_short_name AS organisation, lpu_short_name AS unit_name,
    try_strptime(
        regexp_extract(line ->> 'run_dt', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
    ) AS date_time
FROM landed_lines LEFT JOIN facilities ON lpu_id::VARCHAR = (line ->> 'facility_id')
WHERE feed = 'inpatient_studies' AND (line ->> 'studyuid') IS NOT NULL
