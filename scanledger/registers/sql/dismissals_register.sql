-- uses: newest_crm_items
SELECT item_id,
    regexp_replace(
        coalesce(COLUMNS(* EXCLUDE (item_id, left_on)), ''),
        '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
    ) AS "\0",
    coalesce(CASE WHEN try_cast(left_on AS TIMESTAMP) IS NOT NULL THEN
        try_cast(regexp_extract(left_on, '^\d{4}-\d\d-\d\d') AS DATE)
    END, DATE '1900-01-01') AS dismissal_date
FROM (
    SELECT coalesce(id, 0) AS item_id, texts['ufEmployee'] AS employee_name,
        texts['createdBy'] AS created_by, texts['assignedById'] AS assigned_to,
        texts['stageId'] AS stage, texts['ufDepartment'] AS department,
        texts['ufGrounds'] AS grounds, texts['ufRehired'] AS rehired,
        texts['ufLeaveDate'] AS left_on
    FROM newest_crm_items WHERE feed = 'dismissals'
)
