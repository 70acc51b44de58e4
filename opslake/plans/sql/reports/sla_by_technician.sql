-- uses: sync_tickets
SELECT technician, support_group, count(*) AS total_tickets,
    count(*) FILTER (t.sla_violated) AS sla_violated,
    count(*) FILTER (NOT t.sla_violated) AS sla_met,
    ((20000 * sla_met + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12, 2) AS sla_pct,
    ((sign(sum(ms)) * ((abs(sum(ms)) + 18000 * count(ms)) // (36000 * count(ms))))::BIGINT
        * 0.01)::DECIMAL(12, 2) AS avg_resolution_hours
FROM (SELECT *, epoch_ms(resolved_time) - epoch_ms(created_time) AS ms FROM sync_tickets) t
WHERE technician IS NOT NULL GROUP BY technician, support_group
