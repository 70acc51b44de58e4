-- What publish_tickets returns, except for the text of the messages.
-- uses: flat_tickets
SELECT page_id, record_no, 'sdp.tickets.raw' AS topic, id_text AS msg_key, status, created_time
FROM flat_tickets WHERE created_time > TIMESTAMP '2024-01-31 12:00:00' - INTERVAL 7 DAY
