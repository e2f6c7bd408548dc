-- uses: newest_tickets
SELECT ticket_key, ticket ->> 'summary' AS summary, times[1] AS created_at, times[2] AS updated_at,
    times[3] AS resolved_at, times[4] AS status_start_time, times[5] AS deadline,
    ticket ->> '$.status.display' AS status_display,
    ticket ->> '$.previousStatus.display' AS previous_status_display,
    ticket ->> '$.statusType.display' AS status_type_display,
    ticket ->> '$.resolution.display' AS resolution_display,
    ticket ->> '$.project.display' AS project_display,
    ticket ->> '$.priority.display' AS priority_display,
    ticket ->> '$.assignee.display' AS assignee_display,
    ticket ->> '$.createdBy.display' AS created_by_display,
    ticket ->> '$.resolvedBy.display' AS resolved_by_display,
    CASE WHEN json_type(ticket, '$.tags') = 'ARRAY' THEN ticket ->> '$.tags[*]' END AS tags,
    CASE
        WHEN as_json LIKE '[%' AND json_valid(as_json)
            THEN coalesce(array_to_string(as_json ->> '$[*]', '; '), '')
        ELSE ticket ->> 'Line'
    END AS support_line,
    try_cast(ticket ->> 'commentWithExternalMessageCount' AS INT) AS external_comments,
    try_cast(ticket ->> 'commentWithoutExternalMessageCount' AS INT) AS internal_comments,
    'https://tracker.example/' || ticket_key AS issue_url
FROM (SELECT *, replace(ticket ->> 'Line', '''', '"') AS as_json FROM newest_tickets)
