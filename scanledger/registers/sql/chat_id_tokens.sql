WITH words AS (
    SELECT message_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT message_id, regexp_split_to_array(message_text, '[,\t-\r\x85\pZ]') AS parts
        FROM chat_messages
    )
)
SELECT message_id, row_number() OVER (PARTITION BY message_id ORDER BY min(place))::INT AS token_no,
    token
FROM words
WHERE regexp_full_match(token, '[Aa\x{410}\x{430}]?[0-9]{4,20}')
GROUP BY message_id, token
