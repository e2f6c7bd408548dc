-- uses: report_grid_rows
WITH latest AS (
    SELECT board, report_date, table_index, measures
    FROM report_grid_rows JOIN landed_files USING (file_id)
    QUALIFY rank() OVER (PARTITION BY board ORDER BY landed_at DESC, file_id DESC) = 1
        AND row_index = max(row_index) FILTER (table_index <> 4 OR len(measures) = 10)
            OVER (PARTITION BY file_id, table_index, report_date)
), aligned AS (
    SELECT board, report_date, first(measures) FILTER (table_index = 0) AS signed,
        first(measures) FILTER (table_index = 5) AS validations,
        coalesce(
            first(list_select(measures, [1, 3, 5, 7, 8])) FILTER (table_index = 4),
            first(measures) FILTER (table_index = 1)
        ) AS conducted,
        first(measures) FILTER (table_index = 2) AS studies,
        first(measures) FILTER (table_index = 3) AS readings
    FROM latest
    WHERE report_date >= '2026-06-25'
        AND (table_index <> 4 OR report_date = '2026-06-30')
    GROUP BY board, report_date
)
SELECT board, report_date, signed[1] AS signed_ct, signed[3] AS signed_mmg, signed[5] AS signed_mri,
    signed[7] AS signed_xr_adult, signed[8] AS signed_xr_child, validations[1] AS validated,
    conducted[1] AS conducted_ct, conducted[2] AS conducted_mmg, conducted[3] AS conducted_mri,
    conducted[4] AS conducted_xr_adult, conducted[5] AS conducted_xr_child,
    studies[1] AS partner_studies_mmg, studies[2] AS partner_studies_xr,
    readings[1] AS partner_reads_mmg, readings[2] AS partner_reads_xr
FROM aligned
