-- uses: flat_tickets
SELECT * EXCLUDE (page_id, record_no, id_text) REPLACE (
    first_value(created_time) OVER (PARTITION BY ticket_id ORDER BY page_id, record_no)
        AS created_time
)
FROM flat_tickets WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY page_id DESC, record_no DESC) = 1
