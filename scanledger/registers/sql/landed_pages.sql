SELECT file_id, feed, landed_at, CASE WHEN json_valid(body) THEN body END AS page
FROM landed_files
