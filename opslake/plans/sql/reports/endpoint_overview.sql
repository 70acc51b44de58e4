SELECT group_name, protection_status, count(*) AS device_count,
    sum(threats_detected)::BIGINT AS total_threats,
    sum(vulnerabilities_count)::BIGINT AS total_vulnerabilities,
    count(*) FILTER (real_time_protection IS NOT TRUE) AS rt_protection_off,
    count(*) FILTER (last_scan < TIMESTAMPTZ '2024-01-24 12:00:00+00') AS not_scanned_7d,
    count(*) FILTER (av_bases_date < TIMESTAMPTZ '2024-01-28 12:00:00+00') AS outdated_bases
FROM endpoint_devices WHERE is_managed GROUP BY ALL
