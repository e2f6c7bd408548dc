-- uses: crm_items, crm_items_decoded
SELECT feed, id, texts
FROM crm_items LEFT JOIN (
    SELECT file_id, item_index, map_from_entries(list((field_name, field_value))) AS texts
    FROM crm_items_decoded GROUP BY ALL
) USING (file_id, item_index)
QUALIFY (feed = 'dismissals' AND coalesce(id, 0) = 0) OR row_number() OVER (
    PARTITION BY feed, id ORDER BY landed_at DESC, file_id DESC, item_index DESC
) = 1
