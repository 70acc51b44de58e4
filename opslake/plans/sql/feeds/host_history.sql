-- Each monitored host's first and last record.
-- uses: api_records
SELECT r ->> 'hostid' AS host_id,
    first(r ORDER BY page_id, record_no) AS oldest,
    last(r ORDER BY page_id, record_no) AS newest,
    last(fetched_at ORDER BY page_id, record_no) AS last_seen_at
FROM api_records WHERE kind = 'host.get' AND (r ->> 'hostid') <> ''
GROUP BY ALL
