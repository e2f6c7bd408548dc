SELECT event_id, max(change_time) AS deferred_since,
    count(DISTINCT change_time) FILTER (status = 'DEFERRED') AS cnt_deferred,
    min(change_time) FILTER (status = 'RUNNING') AS first_running
FROM status_changes
WHERE change_time IS NOT NULL AND status IS NOT NULL
GROUP BY event_id
HAVING last(status ORDER BY change_time, status) = 'DEFERRED'
