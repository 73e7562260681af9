-- The state of each order after its last change.
SELECT order_id, update_id, updated_at, order_status AS status,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS dias_entrega
FROM ${winning_changes} WHERE NOT is_deleted
