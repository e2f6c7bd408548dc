SELECT feed, CASE WHEN json_valid(text) THEN text END AS line
FROM (
    SELECT feed, unnest(string_split(body, chr(10))) AS text
    FROM landed_files
    WHERE feed IN ('inpatient_studies', 'inpatient_orders', 'load_log')
)
