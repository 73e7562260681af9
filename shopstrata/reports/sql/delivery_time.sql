-- Delivery days per state.
SELECT estado, count(*) AS qtd_pedidos_entregues,
       avg(dias_entrega)::DECIMAL(30,10)::DECIMAL(10,2) AS media_dias_entrega,
       min(dias_entrega) AS minimo_dias, max(dias_entrega) AS maximo_dias
FROM ${timed_deliveries} GROUP BY estado ORDER BY media_dias_entrega DESC, estado NULLS FIRST
