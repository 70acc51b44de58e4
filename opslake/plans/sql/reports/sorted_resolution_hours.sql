-- The values whose quantiles approx_resolution_percentiles estimates.
-- uses: sync_tickets
SELECT priority, category,
    list_sort(list((epoch_ms(resolved_time) - epoch_ms(created_time)) / 3600000)) AS hours
FROM sync_tickets WHERE created_time IS NOT NULL AND resolved_time IS NOT NULL GROUP BY ALL
