-- Pairs every ticket with every alert of its day, which is what the job's daily counts avoid.
-- uses: sync_tickets, sync_problems
SELECT created_time::DATE AS day, count(DISTINCT ticket_id) AS tickets_created,
    count(DISTINCT problem_id) AS alerts,
    (SELECT count(*) FROM endpoint_devices WHERE protection_status = 'Critical') AS critical_devices
FROM sync_tickets FULL JOIN sync_problems ON created_time::DATE = clock::DATE
WHERE greatest(created_time, clock) >= TIMESTAMP '2024-01-31 12:00:00' - INTERVAL 30 DAY
GROUP BY 1
