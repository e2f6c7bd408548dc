-- uses: load_events
-- The last run copies again everything that it does not expire.
SELECT DISTINCT entity, loaded, TIMESTAMP '2026-07-01 09:00:00' AS load_datetime
FROM load_events
WHERE entity IN ('exams', 'conclusions', 'trauma', 'hold')
    AND loaded BETWEEN '2026-06-16 09:00:00' AND '2026-07-01 09:00:00'
