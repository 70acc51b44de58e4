WITH records AS (
    SELECT *, nullif(unnest([l.sku_id FOR l IN coalesce(assigned_licenses, [])] || [NULL]), '')
        AS sku_id
    FROM cloud_users
), kept AS (
    SELECT * FROM records
    QUALIFY sku_id IS NOT NULL OR count(sku_id) OVER (PARTITION BY user_id) = 0
), history AS (
    SELECT user_id, sku_id, first(r ORDER BY fetched_at) AS f, last(r ORDER BY fetched_at) AS l
    FROM kept r GROUP BY ALL
)
SELECT user_id, sku_id,
    if(sku_id IS NULL, lower(f.user_principal_name), f.user_principal_name) AS upn,
    lower(l.user_principal_name) AS email, l.display_name, l.department, l.job_title,
    l.account_enabled IS NOT FALSE AS account_enabled,
    coalesce(n.friendly_name, sku_id, 'No License') AS friendly_name,
    make_timestamp(epoch_us(f.created_datetime)) AS created_datetime
FROM history LEFT JOIN sku_names n USING (sku_id)
