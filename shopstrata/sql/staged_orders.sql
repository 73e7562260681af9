-- Purchases paired with their customer rows; repeated rows multiply.
SELECT order_id, customer_unique_id AS cliente_id, customer_state AS estado, customer_city AS cidade,
       order_status AS status, order_purchase_timestamp AS data_compra,
       order_delivered_customer_date AS data_entrega, order_estimated_delivery_date AS data_estimada,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS dias_entrega
FROM raw_orders JOIN raw_customers USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL
