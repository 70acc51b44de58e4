-- uses: checked_messages
SELECT topic, count(*) - count(reason) AS accepted, count(reason) AS refused,
    min(published_at) AS first_published_at, max(published_at) AS last_published_at
FROM checked_messages GROUP BY topic
