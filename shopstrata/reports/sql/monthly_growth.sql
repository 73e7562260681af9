-- Orders per month of 2017 and 2018 against the month before.
WITH months AS (SELECT ano_mes, count(*) AS pedidos FROM ${distinct_orders} GROUP BY ano_mes)
SELECT * FROM ${growth_of_months} ORDER BY ano_mes
