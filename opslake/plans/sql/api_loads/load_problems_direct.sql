-- uses: flat_polls
SELECT problem_id, coalesce(last_host, '') AS host_name, coalesce(own_name, '') AS problem_name,
    severity, severity_level, status,
    epoch_ms(if(regexp_full_match(clock_text, '-?\d+'), clock_text::BIGINT, 0) * 1000)
        AS started_at,
    acknowledged
FROM flat_polls
QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY fetched_at DESC) = 1
