-- uses: sync_directory_computers
SELECT computer_name, enabled, count(device_id) AS device_count,
    make_timestamp(epoch_us(max(d.av_bases_date))) AS av_bases_date,
    if(device_count = 0, 'missing', 'outdated') AS finding
FROM sync_directory_computers
LEFT JOIN endpoint_devices d ON lower(device_name) = lower(computer_name)
GROUP BY computer_name, enabled
HAVING device_count = 0 OR max(d.av_bases_date) < TIMESTAMPTZ '2024-01-28 12:00:00+00'
