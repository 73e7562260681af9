-- Active customers, their orders and their share for every state.
SELECT estado, count(DISTINCT cliente_id) AS qtd_clientes, count(DISTINCT order_id) AS qtd_pedidos,
       (100 * qtd_clientes / nullif(sum(qtd_clientes) OVER (), 0))::DECIMAL(30,10)::DECIMAL(5,2) AS percentual
FROM ${staged_orders} WHERE status NOT IN ('canceled', 'unavailable') GROUP BY estado
