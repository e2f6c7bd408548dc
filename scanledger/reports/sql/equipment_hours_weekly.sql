-- uses: outpatient_exams
WITH days AS (
    SELECT modality, ae_title, conduct_mo_name, conduct_mu_name, work_day,
        count(DISTINCT hh) AS slots, max(hh) - min(hh) + 1 AS span
    FROM outpatient_exams WHERE modality IN ('CT', 'MRI') GROUP BY ALL
), weeks AS (
    SELECT modality, ae_title, conduct_mo_name, conduct_mu_name,
        date_trunc('week', work_day)::DATE AS week_start, isoyear(work_day)::INT AS iso_year,
        week(work_day)::INT AS iso_week, count(*) AS days_worked,
        sum(slots)::BIGINT AS hour_slots, sum(span)::BIGINT AS hour_span
    FROM days GROUP BY ALL
)
SELECT *, round_even(avg(10 * hour_slots) OVER device, 0) / 10 AS avg_slots,
    round_even(avg(10 * hour_span) OVER device, 0) / 10 AS avg_span
FROM weeks
WINDOW device AS (PARTITION BY modality, ae_title, conduct_mo_name, conduct_mu_name)
