-- uses: equipment_hours_daily
PIVOT (
    SELECT ae_title, date_trunc('month', work_day)::DATE AS month_start,
        unnest(['slots', 'span']) AS measure, unnest([hour_slots, hour_span]) AS worked,
        strftime(work_day, 'd%d') AS day_label
    FROM equipment_hours_daily
)
ON day_label IN (
    d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16,
    d17, d18, d19, d20, d21, d22, d23, d24, d25, d26, d27, d28, d29, d30, d31
)
USING max(worked)
