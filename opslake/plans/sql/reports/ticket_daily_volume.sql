-- uses: sync_tickets
SELECT created_time::DATE AS ticket_date, status, priority, category, count(*) AS ticket_count
FROM sync_tickets WHERE created_time IS NOT NULL GROUP BY ALL
