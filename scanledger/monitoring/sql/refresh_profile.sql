-- uses: load_events
WITH recent AS (
    SELECT * FROM load_events WHERE loaded >= '2026-06-01 09:00:00'
), entities AS (
    SELECT entity FROM recent
    UNION SELECT unnest(['exams', 'conclusions', 'trauma', 'hold', 'queue', 'task'])
), busiest AS (
    SELECT entity, array_to_string(
        list(time_slot || ' (' || n || ')' ORDER BY n DESC, time_slot)[:3], ', '
    ) AS top_slots
    FROM (SELECT entity, time_slot, count(*) AS n FROM recent GROUP BY ALL)
    GROUP BY entity
)
SELECT entity, count(loaded) AS total_events, min(loaded) AS first_loaded,
    max(loaded) AS last_loaded,
    (max(local_time)::DATE - min(local_time)::DATE + 1)::INT AS days_span,
    round_even(100 * total_events / days_span, 0) / 100 AS avg_per_day, top_slots
FROM entities LEFT JOIN recent USING (entity) LEFT JOIN busiest USING (entity)
GROUP BY entity, top_slots
