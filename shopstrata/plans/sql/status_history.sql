-- Each order's periods of one status.
WITH changes AS (
    SELECT DISTINCT order_id, updated_at, update_id, is_deleted,
           CASE WHEN NOT is_deleted THEN order_status END AS status
    FROM order_updates
), starts AS (
    SELECT * FROM changes
    WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, update_id)
    QUALIFY lag(is_deleted) OVER w IS DISTINCT FROM is_deleted OR lag(status) OVER w IS DISTINCT FROM status
)
SELECT order_id, (row_number() OVER w)::INT AS version, status AS order_status, is_deleted,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, update_id)
