-- uses: sync_tickets
SELECT count(*) FILTER (status ILIKE 'Open') AS open_tickets,
    count(*) FILTER (status ILIKE 'Open' AND is_overdue) AS overdue_tickets,
    if(count(*) = 0, 0, 100 * count(*) FILTER (sla_violated IS NOT TRUE) / count(*))
        AS sla_compliance_pct,
    sum(date_diff('hour', created_time, resolved_time))::DOUBLE
        / count(resolved_time - created_time) AS avg_resolution_hours,
    count(*) FILTER (strftime(created_time, '%Y-%m') = '2024-01') AS tickets_this_month,
    count(*) FILTER (strftime(closed_time, '%Y-%m') = '2024-01') AS closed_this_month
FROM sync_tickets
