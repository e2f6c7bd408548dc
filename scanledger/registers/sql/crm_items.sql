-- uses: landed_pages
SELECT *, try_cast(
    regexp_extract(item ->> 'id', if(json_type(item, 'id') = 'VARCHAR', '^\d+$', '^-?\d+$'))
    AS BIGINT
) AS id
FROM (
    SELECT file_id, feed, landed_at, unnest(items) AS item,
        generate_subscripts(items, 1)::INT - 1 AS item_index
    FROM (SELECT *, json_extract(page, '$.result.items[*]') AS items FROM landed_pages)
    WHERE feed IN ('appeals', 'dismissals')
)
WHERE json_type(item) = 'OBJECT'
