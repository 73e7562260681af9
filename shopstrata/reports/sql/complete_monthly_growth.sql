-- Monthly growth without the two incomplete months.
WITH months AS (
    SELECT ano_mes, count(*) AS pedidos FROM ${distinct_orders}
    WHERE ano_mes NOT IN ('2018-09', '2018-10') GROUP BY ano_mes
)
SELECT * FROM ${growth_of_months} ORDER BY ano_mes
