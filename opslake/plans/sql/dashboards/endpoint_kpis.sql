SELECT count(*) FILTER (protection_status ILIKE 'Unprotected') AS unprotected_devices,
    count(*) FILTER (protection_status ILIKE 'Critical') AS critical_devices,
    count(*) FILTER (protection_status ILIKE 'Warning') AS warning_devices,
    count(*) FILTER (protection_status ILIKE 'OK') AS protected_devices,
    if(count(*) = 0, 0, 100 * protected_devices / count(*)) AS coverage_pct,
    count(*) - count(*) FILTER (av_bases_date >= TIMESTAMPTZ '2024-01-28 00:00:00+00')
        AS outdated_bases,
    count(*) - count(*) FILTER (last_scan >= TIMESTAMPTZ '2024-01-24 00:00:00+00')
        AS not_scanned_7d,
    coalesce(sum(threats_detected), 0)::BIGINT AS total_threats,
    coalesce(sum(vulnerabilities_count), 0)::BIGINT AS total_vulnerabilities,
    count(*) FILTER (real_time_protection IS NOT TRUE) AS rtp_disabled
FROM endpoint_devices
