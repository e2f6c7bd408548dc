-- uses: landed_pages
WITH grids AS (
    SELECT file_id, page ->> 'board' AS board, generate_subscripts(parts, 1) AS table_no,
        json_extract(unnest(parts), '$[*]') AS lines
    FROM (SELECT *, json_extract(page, '$.tables[*]') AS parts FROM landed_pages)
    WHERE feed = 'grids'
), grid_lines AS (
    SELECT file_id, board, table_no, generate_subscripts(lines, 1) AS row_no,
        json_extract_string(unnest(lines), '$[*]') AS cells
    FROM grids
)
SELECT file_id, table_no::INT - 1 AS table_index, row_no::INT - 1 AS row_index, board,
    try_strptime(
        regexp_extract(cells[1], '^[\s\pZ]*(\d\d\.\d\d\.\d{4})[\s\pZ]*$', 1), '%d.%m.%Y'
    )::DATE AS report_date,
    [
        if(digits = '', 0, try_cast(regexp_extract(digits, '^[+-]?\d+$') AS BIGINT))
        FOR digits IN [
            translate(cell, ' ' || chr(160), '')
            FOR cell IN cells[2:1 + [10, 6, 3, 3, 10, 1][table_no]]
        ]
    ] AS measures
FROM grid_lines
WHERE board IS NOT NULL AND row_no > [2, 3, 1, 1, 2, 1][table_no] AND report_date IS NOT NULL
