-- Every record in every distinct, readable API page.
WITH pages AS (
    SELECT entity AS kind, page_id, fetched_at, try_cast(body AS JSON) -> 'value' AS records
    FROM odata_pages
    UNION
    SELECT rpc_method, page_id, fetched_at, try_cast(body AS JSON) -> 'result'
    FROM rpc_pages WHERE NOT json_exists(try_cast(body AS JSON), '$.error')
    UNION
    SELECT 'tickets', page_id, fetched_at, try_cast(body AS JSON) -> 'requests' FROM ticket_pages
)
SELECT kind, page_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    generate_subscripts(records -> '$[*]', 1)::INTEGER AS record_no,
    unnest(records -> '$[*]') AS r
FROM pages WHERE json_type(records) = 'ARRAY'
