-- uses: landed_pages, crm_items
WITH results AS (
    SELECT file_id, feed, landed_at, json_extract(page, '$.result') AS result
    FROM landed_pages
    WHERE feed LIKE 'crm%' AND json_type(page, '$.result') IN ('OBJECT', 'ARRAY')
    QUALIFY feed = 'crm_users'
        OR row_number() OVER (PARTITION BY feed ORDER BY landed_at DESC, file_id DESC) = 1
), metadata AS (
    SELECT unnest(json_keys(result, '$.fields')) AS field_name,
        unnest(json_extract(result, '$.fields.*')) AS meta
    FROM results WHERE feed = 'crm_fields'
), entries AS (
    SELECT file_id, feed, landed_at, unnest(items) AS entry, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(result, '$[*]') AS items FROM results)
), labels AS (
    SELECT 'user' AS source, entry ->> 'ID' AS code,
        nullif(concat_ws(
            ' ', nullif(entry ->> 'LAST_NAME', ''), nullif(entry ->> 'NAME', ''),
            nullif(entry ->> 'SECOND_NAME', '')
        ), '') AS label
    FROM entries WHERE feed = 'crm_users'
    QUALIFY row_number() OVER (
        PARTITION BY code ORDER BY landed_at DESC, file_id DESC, place DESC
    ) = 1
    UNION ALL
    SELECT entry ->> 'ENTITY_ID', entry ->> 'STATUS_ID', entry ->> 'NAME'
    FROM entries WHERE feed = 'crm_statuses'
    UNION ALL
    SELECT 'items of ' || field_name, choice ->> 'ID', choice ->> 'VALUE'
    FROM (SELECT field_name, unnest(json_extract(meta, '$.items[*]')) AS choice FROM metadata)
), fields AS (
    SELECT file_id, item_index, unnest(json_keys(item)) AS field_name,
        unnest(json_extract(item, '$.*')) AS content
    FROM crm_items
), described AS (
    SELECT file_id, item_index, field_name, meta ->> 'type' AS kind,
        CASE
            WHEN field_name = 'stageId' THEN 'STAGE'
            WHEN field_name = 'sourceId' THEN 'SOURCE'
            WHEN kind IN ('user', 'employee') THEN 'user'
            WHEN kind = 'enumeration' THEN 'items of ' || field_name
        END AS source,
        kind IN ('user', 'employee', 'enumeration')
            AND (meta ->> 'isMultiple') IS DISTINCT FROM 'true' AS first_only,
        if(json_type(content) = 'ARRAY', json_extract(content, '$[*]') || [NULL], [content])
            AS parts
    FROM fields LEFT JOIN metadata USING (field_name)
    WHERE json_type(content) <> 'NULL'
), elements AS (
    SELECT *, if(json_type(part) = 'BOOLEAN', if(part = 'true', 'yes', 'no'), part ->> '$') AS code
    FROM (SELECT *, unnest(parts) AS part, generate_subscripts(parts, 1) AS place FROM described)
    WHERE place = 1 OR first_only IS NOT TRUE
)
SELECT file_id, item_index, field_name,
    coalesce(string_agg(coalesce(label, code), '; ' ORDER BY place), '') AS field_value
FROM elements LEFT JOIN labels USING (source, code)
GROUP BY file_id, item_index, field_name
