-- uses: inpatient_hours_daily
SELECT *, round_even(avg(10 * hour_slots) OVER device, 0) / 10 AS avg_slots,
    round_even(avg(10 * hour_span) OVER device, 0) / 10 AS avg_span
FROM (
    SELECT device_type, ae_title, organisation, unit_name,
        date_trunc('week', work_day)::DATE AS week_start, isoyear(work_day)::INT AS iso_year,
        week(work_day)::INT AS iso_week, count(*) AS days_worked,
        sum(hour_slots)::BIGINT AS hour_slots, sum(hour_span)::BIGINT AS hour_span
    FROM inpatient_hours_daily WHERE device_type IN ('CT', 'MRI') GROUP BY ALL
)
WINDOW device AS (PARTITION BY device_type, ae_title, organisation, unit_name)
