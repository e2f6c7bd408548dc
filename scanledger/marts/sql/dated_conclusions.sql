SELECT *, assignment_result_doc_created_date AS signed_at,
    assignment_describe_start_date AS read_start,
    (signed_at + INTERVAL 3 HOUR)::DATE AS doc_date,
    (conduct_date + INTERVAL 3 HOUR)::DATE AS conduct_day,
    (read_start + INTERVAL 3 HOUR)::DATE AS read_day,
    assignment_describe_mu_id = 770000000001 AS at_centre
FROM conclusions
