WITH examined AS (SELECT study_uid FROM exams WHERE study_uid <> ''),
concluded AS (SELECT study_uid FROM conclusions WHERE study_uid <> ''),
viewed AS (SELECT study_iuid AS study_uid FROM viewer_log WHERE study_iuid <> '')
SELECT study_uid,
    CASE
        WHEN study_uid IN (FROM examined) THEN 'undescribed'
        WHEN study_uid IN (FROM concluded) THEN 'no_exam'
        ELSE 'viewer_only'
    END AS gap,
    study_uid IN (FROM viewed) AS was_viewed
FROM (
    (FROM examined UNION FROM concluded UNION FROM viewed)
    EXCEPT (FROM examined INTERSECT FROM concluded)
)
