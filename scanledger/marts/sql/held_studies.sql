-- uses: clean_mirror, study_task_state
WITH holds AS (
    SELECT *, coalesce(ended_at, TIMESTAMP '2026-07-01 09:00') AS held_until
    FROM clean_mirror WHERE feed = 'hold' AND accession_number <> ''
), stretches AS (
    SELECT *, lead(moment) OVER (PARTITION BY accession_number ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT accession_number, unnest([created_at, held_until]) AS moment FROM holds)
), lost AS (
    SELECT accession_number, sum(epoch_us(next_moment) - epoch_us(moment)) // 1000000 AS seconds
    FROM stretches SEMI JOIN holds ON holds.accession_number = stretches.accession_number
        AND created_at <= moment AND next_moment <= held_until
    GROUP BY ALL
), sites AS (
    SELECT accession_number, first(conduct_mo_name ORDER BY conduct_date, conduct_mo_name) AS site
    FROM exams WHERE conduct_date IS NOT NULL AND conduct_mo_name IS NOT NULL GROUP BY ALL
)
SELECT accession_number, site, count(DISTINCT [created_at, ended_at]) AS holds,
    min(created_at) AS first_held_at, count(ended_at) = count(*) AS all_ended,
    coalesce(seconds, 0)::BIGINT AS held_seconds,
    first(comments ORDER BY created_at DESC NULLS LAST, comments) FILTER (comments <> '')
        AS last_comment,
    queue_status
FROM holds
LEFT JOIN lost USING (accession_number)
LEFT JOIN sites USING (accession_number)
LEFT JOIN study_task_state USING (accession_number)
GROUP BY ALL
