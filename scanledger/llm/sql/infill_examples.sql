WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS tokens, len(tokens) AS n,
        [
            ('0x' || substr(sha256('1:' || coalesce(doc_id::VARCHAR, '')), start, 8))::BIGINT
            FOR start IN [1, 9, 17, 25]
        ] AS draws
    FROM documents
), cut AS (
    SELECT doc_id, whole, n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS first_cut,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS last_cut,
        coalesce(array_to_string(tokens[1:first_cut], ''), '') AS prefix,
        coalesce(array_to_string(tokens[first_cut + 1:last_cut], ''), '') AS middle,
        coalesce(array_to_string(tokens[last_cut + 1:], ''), '') AS suffix,
        CASE
            WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
