-- uses: landed_lines
SELECT line ->> 'entity' AS entity, line ->> 'event_type' AS event_type,
    try_strptime(
        regexp_extract(line ->> 'loaded', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
    ) AS loaded,
    loaded + INTERVAL 3 HOUR AS local_time,
    printf('%02d:%02d', hour(local_time), minute(local_time) // 20 * 20) AS time_slot
FROM landed_lines
WHERE feed = 'load_log' AND entity IS NOT NULL AND loaded IS NOT NULL
