SELECT * FROM (
    SELECT DISTINCT message_id, chat_id, sent_at,
        regexp_replace(message_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS message_text
    FROM chat_messages
)
WHERE message_text <> '' AND NOT regexp_matches(message_text, '#bot$|\[/USER\]|\[USER=[0-9]+\]')
