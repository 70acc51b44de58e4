-- uses: sync_user_licenses
WITH pulls AS (
    SELECT DISTINCT user_id, fetched_at, [l.sku_id FOR l IN assigned_licenses] AS skus
    FROM cloud_users
), listed AS (
    SELECT user_id, unnest(skus) AS sku_id, fetched_at, next_pull
    FROM (SELECT *, lead(fetched_at) OVER (PARTITION BY user_id ORDER BY fetched_at) AS next_pull
        FROM pulls)
), last_listed AS (
    SELECT * FROM listed
    QUALIFY row_number() OVER (PARTITION BY user_id, sku_id ORDER BY fetched_at DESC) = 1
)
SELECT user_id, sku_id, friendly_name, email, display_name, department,
    make_timestamp(epoch_us(fetched_at)) AS last_held_at,
    make_timestamp(epoch_us(next_pull)) AS missing_since
FROM sync_user_licenses JOIN last_listed USING (user_id, sku_id) WHERE next_pull IS NOT NULL
