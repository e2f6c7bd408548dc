-- uses: dated_conclusions, study_task_state
WITH studies AS (
    SELECT date_trunc('month', doc_date)::DATE AS month_start, conduct_district_name,
        conduct_mo_name, date_sub('hour', coalesce(hold_end, conduct_date), signed_at) AS hours
    FROM dated_conclusions LEFT JOIN study_task_state USING (accession_number)
    WHERE accession_number <> '' AND signed_at IS NOT NULL AND assessment_result_type_code <> 3
    QUALIFY row_number() OVER (
        PARTITION BY accession_number
        ORDER BY signed_at, diagnostic_code, conduct_district_name, conduct_mo_name, conduct_date
    ) = 1
), grains AS (
    SELECT 'organisation' AS grain, * FROM studies
    UNION ALL SELECT 'district', month_start, conduct_district_name, NULL, hours FROM studies
    UNION ALL SELECT 'month', month_start, NULL, NULL, hours FROM studies
)
SELECT grain, month_start, conduct_district_name, conduct_mo_name, count(*) AS studies,
    count(*) FILTER (hours < 24) AS under_24h,
    count(*) FILTER (hours BETWEEN 24 AND 47) AS under_48h,
    count(*) - under_24h - under_48h AS from_48h, under_24h / count(*) AS share_under_24h
FROM grains
GROUP BY grain, month_start, conduct_district_name, conduct_mo_name
