-- uses: inpatient_studies
SELECT line ->> 'device_type' AS device_type, line ->> 'ae_title' AS ae_title, organisation,
    unit_name, date_time::DATE AS work_day, count(DISTINCT hour(date_time))::INT AS hour_slots,
    (max(hour(date_time)) - min(hour(date_time)) + 1)::INT AS hour_span
FROM inpatient_studies
WHERE ae_title IS NOT NULL AND work_day BETWEEN '2026-01-01' AND '2026-06-30'
GROUP BY ALL
