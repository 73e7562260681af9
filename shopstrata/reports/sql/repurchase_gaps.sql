-- Every repeat order with the person's order before it.
SELECT order_id, cliente_id, (row_number() OVER w)::INT AS order_number, lag(order_id) OVER w AS previous_order_id,
       (data_compra::DATE - lag(data_compra::DATE) OVER w)::INT AS gap_days,
       estado IS DISTINCT FROM lag(estado) OVER w AS state_changed
FROM ${distinct_orders} WHERE cliente_id IS NOT NULL
WINDOW w AS (PARTITION BY cliente_id ORDER BY data_compra, order_id)
QUALIFY order_number > 1
