-- uses: load_threat_events
SELECT detected_at::DATE AS detection_date, count(*) AS detection_count
FROM load_threat_events WHERE detected_at IS NOT NULL GROUP BY ALL
