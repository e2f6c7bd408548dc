-- uses: ticket_copies
SELECT * FROM ticket_copies
WHERE created_year = 2026
QUALIFY row_number() OVER (
    PARTITION BY ticket_key ORDER BY landed_at DESC, file_id DESC, place DESC
) = 1
