-- Each monitoring trigger's last record.
-- uses: api_records
SELECT r ->> 'triggerid' AS triggerid, r FROM api_records WHERE kind = 'trigger.get'
QUALIFY row_number() OVER (PARTITION BY triggerid ORDER BY page_id DESC, record_no DESC) = 1
