-- uses: api_records
SELECT r ->> 'skuId' AS sku_id, r ->> 'skuPartNumber' AS sku_part_number,
    coalesce(n.friendly_name, sku_part_number) AS friendly_name,
    r ->> 'capabilityStatus' AS capability_status,
    coalesce(try_cast(r ->> 'consumedUnits' AS INTEGER), 0) AS consumed_units,
    coalesce(try_cast(r ->> '$.prepaidUnits.enabled' AS INTEGER), 0) AS enabled_units,
    coalesce(try_cast(r ->> '$.prepaidUnits.suspended' AS INTEGER), 0) AS suspended_units,
    coalesce(try_cast(r ->> '$.prepaidUnits.warning' AS INTEGER), 0) AS warning_units,
    enabled_units - consumed_units AS available_units,
    CASE WHEN enabled_units > 0
        THEN (20000 * consumed_units::BIGINT + enabled_units) // (2 * enabled_units::BIGINT) * 0.01
        ELSE 0 END::DECIMAL(12, 2) AS utilization_pct,
    [plan ->> 'servicePlanName' FOR plan IN json_extract(r, '$.servicePlans[*]')] AS service_plans
FROM api_records LEFT JOIN sku_names n ON n.sku_id = (r ->> 'skuId')
WHERE kind = 'subscribedSkus' AND (r ->> 'skuId') <> ''
QUALIFY row_number() OVER (PARTITION BY r ->> 'skuId' ORDER BY page_id DESC, record_no DESC) = 1
