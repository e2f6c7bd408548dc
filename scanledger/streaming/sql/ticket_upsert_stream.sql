-- uses: newest_tickets
SELECT ticket_key, ticket ->> '$.status.display' AS status_display,
    ticket ->> '$.assignee.display' AS assignee_display, times[2] AS updated_at,
    times[3] AS resolved_at, file_id AS source_file_id
FROM newest_tickets
