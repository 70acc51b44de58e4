-- uses: checked_messages
SELECT topic, partition_no, msg_offset, reason, msg_value
FROM checked_messages WHERE reason IS NOT NULL
