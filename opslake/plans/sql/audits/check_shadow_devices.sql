-- uses: sync_hosts, sync_directory_computers
SELECT host_id, hostname, ip_address, status, last_seen_at FROM sync_hosts
WHERE NOT EXISTS (FROM sync_directory_computers WHERE lower(computer_name) = lower(hostname))
