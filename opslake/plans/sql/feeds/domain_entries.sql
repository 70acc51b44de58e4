-- The distinct directory entries of the company's domain.
SELECT * REPLACE (make_timestamp(epoch_us(exported_at)) AS exported_at),
    regexp_extract_all(dn, '(?:\\,|[^,])+') AS components,
    list_filter(components, lambda c: c ILIKE 'OU=%')[1][4:] AS nearest_ou,
    coalesce(try_cast(user_account_control[1] AS BIGINT), 0) AS flags,
    try_strptime(when_created[1], '%Y%m%d%H%M%S.0Z') AS created,
    list_transform(
        [try_cast(last_logon_timestamp[1] AS BIGINT), try_cast(pwd_last_set[1] AS BIGINT)],
        lambda ticks: CASE WHEN ticks > 0 AND ticks < 2650467744000000000
            THEN make_timestamp(ticks // 10 - 11644473600000000) END
    ) AS tick_times
FROM directory_entries
WHERE dn ILIKE '%,DC=corp,DC=example'
QUALIFY row_number() OVER (PARTITION BY dn, exported_at) = 1
