-- uses: equipment_hours_daily
SELECT *,
    round_even(10 * total_slots / active_weeks, 0) / 10 AS slots_per_week,
    round_even(10 * total_span / active_weeks, 0) / 10 AS span_per_week,
    round_even(10 * total_slots / days_worked, 0) / 10 AS slots_per_day,
    round_even(10 * total_span / days_worked, 0) / 10 AS span_per_day
FROM (
    SELECT ae_title,
        count(DISTINCT yearweek(work_day)) AS active_weeks, count(*) AS days_worked,
        sum(hour_slots)::BIGINT AS total_slots, sum(hour_span)::BIGINT AS total_span
    FROM equipment_hours_daily
    GROUP BY ALL
)
