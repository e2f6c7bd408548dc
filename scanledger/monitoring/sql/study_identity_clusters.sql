WITH RECURSIVE links AS (
    SELECT accession_number, study_uid FROM exams WHERE accession_number <> '' AND study_uid <> ''
    UNION
    SELECT accession_number, study_uid FROM conclusions
    WHERE accession_number <> '' AND study_uid <> ''
), starts AS (
    -- Only an accession without a smaller neighbour can be the least of its cluster.
    SELECT accession_number
    FROM (SELECT *, min(accession_number) OVER (PARTITION BY study_uid) AS lowest FROM links)
    GROUP BY accession_number HAVING min(lowest) = accession_number
), reached AS (
    SELECT accession_number, accession_number AS origin FROM starts
    UNION
    SELECT l.accession_number, origin
    FROM (SELECT DISTINCT study_uid, origin FROM reached JOIN links USING (accession_number))
    JOIN links l USING (study_uid)
), members AS (
    SELECT accession_number, min(origin) AS cluster_id FROM reached GROUP BY accession_number
), sizes AS (
    SELECT cluster_id, count(DISTINCT accession_number) AS n_accessions,
        count(DISTINCT study_uid) AS n_uids
    FROM members JOIN links USING (accession_number) GROUP BY cluster_id
)
SELECT accession_number, cluster_id, n_accessions, n_uids
FROM members JOIN sizes USING (cluster_id)
WHERE n_accessions > 1
