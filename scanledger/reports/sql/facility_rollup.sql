-- uses: exam_facts
WITH RECURSIVE placed AS (
    SELECT lpu_id, [lpu_id] AS path FROM facilities
    WHERE main_lpu_id IS NULL OR main_lpu_id = lpu_id
        OR main_lpu_id NOT IN (SELECT lpu_id FROM facilities)
    UNION ALL
    SELECT f.lpu_id, list_append(p.path, f.lpu_id)
    FROM placed p JOIN facilities f ON f.main_lpu_id = p.lpu_id AND f.lpu_id <> p.lpu_id
), counted AS (
    SELECT lpu_id, path, count(accession_number) AS own_studies
    FROM facilities
    LEFT JOIN placed USING (lpu_id)
    LEFT JOIN exam_facts ON assignment_mu_id = lpu_id
    GROUP BY ALL
), trees AS (
    SELECT above AS lpu_id, sum(own_studies)::BIGINT AS tree_studies
    FROM (SELECT unnest(path) AS above, own_studies FROM counted) GROUP BY above
)
SELECT lpu_id, path[1] AS top_lpu_id, (len(path) - 1)::INT AS depth, own_studies, tree_studies
FROM counted LEFT JOIN trees USING (lpu_id)
