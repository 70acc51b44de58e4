-- uses: sync_tickets, sync_directory_users
SELECT ticket_id, subject, requester_email, status, created_time FROM sync_tickets
WHERE requester_email IS NOT NULL
    AND NOT EXISTS (FROM sync_directory_users WHERE email = lower(requester_email))
ORDER BY created_time DESC NULLS FIRST, ticket_id LIMIT 50
