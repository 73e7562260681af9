-- The fastest and the slowest listed state.
SELECT first(estado ORDER BY media_dias_entrega, estado) AS fastest_state, min(media_dias_entrega) AS fastest_days,
       first(estado ORDER BY media_dias_entrega DESC, estado) AS slowest_state, max(media_dias_entrega) AS slowest_days,
       (slowest_days::DOUBLE / fastest_days)::DECIMAL(30,10)::DECIMAL(10,2) AS ratio
FROM ${delivery_time} JOIN state_regions ON estado = state_code
HAVING count(*) > 0
