WITH tenths AS (
    SELECT request_id, 404 AS new_status
    FROM {{archived_requests}}
    WHERE status = 200
    QUALIFY row_number() OVER (ORDER BY request_id) % 10 = 0
)
SELECT request_id, coalesce(new_status, status) AS status, bytes, new_status IS NOT NULL AS changed
FROM request_archive LEFT JOIN tenths USING (request_id)
