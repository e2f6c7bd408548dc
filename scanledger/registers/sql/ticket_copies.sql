-- uses: landed_pages
SELECT *, ticket ->> 'key' AS ticket_key, [
    CASE
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN try_strptime(written, '%Y-%m-%d')
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}') THEN
            try_strptime(written[:19], '%Y-%m-%dT%H:%M:%S')
                - to_hours(try_cast(written[24:26] AS INT))
                - to_minutes(try_cast(written[24] || written[27:] AS INT))
    END + INTERVAL 3 HOUR
    FOR written IN json_extract_string(
        ticket, ['createdAt', 'updatedAt', 'resolvedAt', 'statusStartTime', 'deadline']
    )
] AS times,
CASE WHEN times[1] IS NOT NULL AND length(ticket ->> 'createdAt') > 10 THEN
    left(ticket ->> 'createdAt', 4)::INT
END AS created_year
FROM (
    SELECT file_id, landed_at, unnest(tickets) AS ticket, generate_subscripts(tickets, 1) AS place
    FROM (SELECT *, json_extract(page, '$[*]') AS tickets FROM landed_pages WHERE feed = 'tickets')
)
WHERE ticket_key <> ''
