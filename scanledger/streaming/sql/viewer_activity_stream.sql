SELECT time_bucket(INTERVAL 20 MINUTE, opened_at) AS window_start, modality,
    count(*) AS event_count,
    count(*) FILTER (access_method IN ('MANUAL_LOAD', 'SCROLL')) AS active_count,
    count(*) FILTER (access_method IN ('AUTO_LOAD', 'AUTO_GRID')) AS passive_count
FROM (SELECT DISTINCT * FROM viewer_log WHERE opened_at IS NOT NULL)
GROUP BY ALL
