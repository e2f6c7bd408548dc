WITH wide AS (
    SELECT 'exams' AS table_name, count(*) AS total_rows,
        count(nullif(COLUMNS(*)::VARCHAR, '')) AS "\0"
    FROM exams
    UNION ALL BY NAME
    SELECT 'conclusions' AS table_name, count(*) AS total_rows,
        count(nullif(COLUMNS(*)::VARCHAR, '')) AS "\0"
    FROM conclusions
    UNION ALL BY NAME
    SELECT 'study_tasks' AS table_name, count(*) AS total_rows,
        count(nullif(COLUMNS(*)::VARCHAR, '')) AS "\0"
    FROM study_tasks
)
SELECT table_name, column_name, total_rows, total_rows - filled AS empty_rows,
    100 * empty_rows / greatest(total_rows, 1) AS empty_pct, empty_pct > 80 AS mostly_empty
FROM (
    UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled
)
