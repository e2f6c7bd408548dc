WITH studies AS (
    SELECT accession_number, bool_or(feed = 'hold' AND ended_at IS NULL) AS on_hold,
        bool_or(feed = 'trauma') AS is_trauma,
        min(job_name) FILTER (feed = 'referral') AS referrer_job
    FROM study_tasks
    WHERE accession_number <> '' AND feed IN ('hold', 'trauma', 'queue', 'referral')
    GROUP BY accession_number
), last_hold AS (
    SELECT * FROM study_tasks WHERE feed = 'hold' AND ended_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY ended_at DESC, status) = 1
), queued AS (
    SELECT * FROM study_tasks WHERE feed = 'queue'
    QUALIFY row_number() OVER (
        PARTITION BY accession_number
        ORDER BY action_code IS DISTINCT FROM 'DEL_ASSIGNMENT', created_at DESC NULLS LAST,
            status, reading_type_code, action_code, cito
    ) = 1
)
SELECT accession_number, on_hold, h.ended_at AS hold_end, h.status AS hold_status, is_trauma,
    q.status AS queue_status, q.reading_type_code AS queue_reading_type,
    q.action_code AS queue_action, q.cito AS queue_cito, referrer_job
FROM studies
LEFT JOIN last_hold h USING (accession_number)
LEFT JOIN queued q USING (accession_number)
