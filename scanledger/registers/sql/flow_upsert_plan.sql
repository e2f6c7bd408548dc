-- uses: report_grid_rows
WITH writes AS (
    SELECT DISTINCT file_id, report_date, board,
        dense_rank() OVER (ORDER BY landed_at, file_id) AS run_no
    FROM report_grid_rows JOIN landed_files USING (file_id)
    WHERE table_index <> 4 AND report_date >= (landed_at + INTERVAL 3 HOUR)::DATE - 6
)
SELECT file_id, report_date, board, if(run_no = first_run, 'append', 'replace') AS change_kind,
    dense_rank() OVER (PARTITION BY board ORDER BY first_run, report_date)::INT - 1 AS sheet_row
FROM (SELECT *, min(run_no) OVER (PARTITION BY board, report_date) AS first_run FROM writes)
