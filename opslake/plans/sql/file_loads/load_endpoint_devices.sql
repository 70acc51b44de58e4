SELECT * REPLACE (
    make_timestamp(epoch_us(last_visible)) AS last_visible,
    make_timestamp(epoch_us(last_scan)) AS last_scan,
    make_timestamp(epoch_us(av_bases_date)) AS av_bases_date
)
FROM endpoint_devices
