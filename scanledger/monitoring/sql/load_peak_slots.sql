-- uses: load_events
SELECT entity, time_slot, count(*) AS load_count,
    row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, time_slot) = 1 AS is_peak
FROM load_events
GROUP BY entity, time_slot
