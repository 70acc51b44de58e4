-- uses: sync_tickets, sync_license_skus, load_licenses_direct
SELECT 'weekly-full' AS run_name, 'success' AS status, *,
    tickets_written + skus_written + licenses_written AS records_written,
    NULL::VARCHAR AS error_message
FROM (
    SELECT (SELECT count(*) FROM sync_tickets) AS tickets_written,
        (SELECT count(*) FROM sync_license_skus) AS skus_written,
        (SELECT count(*) FROM load_licenses_direct) AS licenses_written
)
