-- The orders after all changes, and where each row comes from.
SELECT DISTINCT *, 'base' AS origin FROM raw_orders WHERE order_id NOT IN (SELECT order_id FROM order_updates)
UNION ALL
SELECT * EXCLUDE (update_id, updated_at, received_at, is_deleted),
       CASE WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'updated' ELSE 'inserted' END
FROM ${winning_changes} WHERE NOT is_deleted
