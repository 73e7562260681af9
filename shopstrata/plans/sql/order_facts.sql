-- One row per order with its customer, totals, main payment type and lowest score.
WITH bought AS (
    SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers,
           sum(price) AS price, sum(freight_value) AS freight
    FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY order_id
), paid AS (
    SELECT order_id, payment_type, sum(payment_value) OVER (PARTITION BY order_id) AS amount
    FROM (SELECT DISTINCT * FROM raw_payments)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC NULLS LAST, payment_sequential) = 1
), rated AS (
    SELECT order_id, min(score) AS lowest_score FROM ${scored_reviews} GROUP BY order_id
)
SELECT order_id, customer_unique_id AS cliente_id, customer_state AS estado, order_status AS status,
       order_purchase_timestamp AS data_compra,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS dias_entrega,
       coalesce(items, 0) AS item_count, coalesce(sellers, 0) AS seller_count,
       price::DECIMAL(20,2) AS items_value, freight::DECIMAL(20,2) AS freight_value,
       amount::DECIMAL(20,2) AS paid_value, payment_type AS main_payment_type, lowest_score
FROM (SELECT DISTINCT * FROM raw_orders)
LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
LEFT JOIN bought USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN rated USING (order_id)
