-- uses: sync_tickets
SELECT category, priority, support_group, technician, count(*) AS open_count,
    count(*) FILTER (is_overdue) AS overdue_count
FROM sync_tickets WHERE status NOT IN ('Closed', 'Resolved', 'Cancelled') GROUP BY ALL
