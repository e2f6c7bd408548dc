-- uses: ticket_copies
SELECT created_year, count(DISTINCT ticket_key) AS tickets, count(*) AS copies
FROM ticket_copies
GROUP BY created_year
