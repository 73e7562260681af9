-- Delivery days and late orders per seller state and customer state.
SELECT seller_state AS estado_vendedor, estado, count(*) AS qtd_pedidos,
       avg(dias_entrega)::DECIMAL(30,10)::DECIMAL(10,2) AS media_dias_entrega, count(data_estimada) AS promised_orders,
       count(*) FILTER (data_entrega::DATE > data_estimada::DATE) AS late_orders,
       (100 * late_orders / nullif(promised_orders, 0))::DECIMAL(30,10)::DECIMAL(5,2) AS late_pct
FROM (SELECT DISTINCT * FROM ${timed_deliveries})
JOIN (SELECT DISTINCT order_id, seller_state FROM raw_order_items JOIN raw_sellers USING (seller_id)) USING (order_id)
GROUP BY seller_state, estado
