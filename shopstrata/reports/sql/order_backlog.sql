-- Open and overdue orders per day and state, by listing every day of every order.
SELECT dia, estado, count(*) AS open_orders, count(*) FILTER (dia > data_estimada::DATE) AS overdue_orders
FROM (
    SELECT *, data_compra::DATE + unnest(range(dias_entrega))::INT AS dia
    FROM (SELECT DISTINCT * FROM ${timed_deliveries})
)
WHERE year(dia) IN (2017, 2018) GROUP BY dia, estado
