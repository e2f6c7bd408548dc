-- uses: appeals_register
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY first_day_of_week) AS in_week,
        list_distinct([part FOR part IN string_split(reasons, '; ') IF part <> '']) AS parts
    FROM appeals_register
)
SELECT first_day_of_week AS week_start, direction, reason, count(*) AS appeals,
    count(*) FILTER (stage = 'Answered') AS answered, count(*) FILTER (is_urgent) AS urgent,
    count(*) / any_value(in_week) AS week_share
FROM (
    SELECT *, urgent = 'yes' AS is_urgent, unnest(if(parts = [], ['Not filled'], parts)) AS reason
    FROM listed
)
GROUP BY ALL
