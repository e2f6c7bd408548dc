-- uses: inpatient_studies, landed_lines
SELECT date_time::DATE AS date_dt, date_time, coalesce(COLUMNS(* EXCLUDE (date_time)), '') AS "\0"
FROM (
    SELECT date_time, s.line ->> 'facility_id' AS facility_id, unit_name AS facility_short_name,
        s.line ->> 'device_type' AS device_type, s.line ->> 'ae_title' AS ae_title,
        s.line ->> 'naz_code' AS procedure_code, s.line ->> 'naz_name' AS procedure_name,
        o.line ->> 'patient_id' AS patient_id, s.line ->> 'accession_number' AS accession_number,
        s.line ->> 'studyuid' AS study_uid, o.line ->> 'pay_type_name' AS pay_type_name,
        o.line ->> 'sign_emp_id' AS sign_emp_id
    FROM inpatient_studies s
    LEFT JOIN (SELECT line FROM landed_lines WHERE feed = 'inpatient_orders') o
        ON (s.line ->> 'naz_id') = (o.line ->> 'naz_id')
    WHERE date_time >= '2026-06-11'
)
