-- uses: priced_studies
WITH earned AS (
    SELECT assignment_result_emp_id AS medical_employee_id, sum(coefficient) AS total
    FROM priced_studies WHERE doc_date BETWEEN '2026-06-01' AND '2026-06-21' GROUP BY ALL
)
SELECT DISTINCT medical_employee_id, recipient_id, fio, department,
    coalesce(total, 0)::DECIMAL(18, 2) AS units,
    CASE
        WHEN done_hours IS NOT NULL
            THEN 3801 * if(monthly_hours > 162.8, 162.8, monthly_hours) / 162.8
        WHEN start_work BETWEEN '2026-06-01' AND '2026-06-30' THEN 3801 * rate * all_days / 21
        ELSE 3801 * rate
    END AS norm,
    round_even(round(1e6 * CASE
        WHEN monthly_hours IS NULL THEN units::DOUBLE * all_days / nullif(days_done, 0)
        ELSE units::DOUBLE * monthly_hours / nullif(done_hours, 0)
    END) / 1e4, 0) / 100 AS projected,
    projected / nullif(norm, 0) AS projected_share, units / nullif(norm, 0) AS achieved_share
FROM staff LEFT JOIN earned USING (medical_employee_id)
WHERE record_type = 'roster' AND sick = 0 AND recipient_id <> 0
