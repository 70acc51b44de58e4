-- What publish_licenses returns, except for the text of the messages.
-- uses: api_records
WITH pulls AS (
    SELECT DISTINCT user_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, assigned_licenses
    FROM cloud_users
)
SELECT 'ms365.licenses.skus.raw' AS topic, coalesce(r ->> 'skuId', '') AS msg_key, fetched_at,
    coalesce(n.friendly_name, r ->> 'skuPartNumber') AS friendly_name
FROM api_records LEFT JOIN sku_names n ON n.sku_id = (r ->> 'skuId') WHERE kind = 'subscribedSkus'
UNION ALL
SELECT 'ms365.licenses.users.raw', user_id || '_' || coalesce(nullif(sku_id, ''), 'none'),
    fetched_at, coalesce(friendly_name, sku_id)
FROM (SELECT *, unnest(assigned_licenses).sku_id AS sku_id FROM pulls)
LEFT JOIN sku_names USING (sku_id)
UNION ALL
SELECT 'ms365.licenses.users.raw', user_id || '_none', fetched_at, 'No License'
FROM pulls WHERE coalesce(len(assigned_licenses), 0) = 0
